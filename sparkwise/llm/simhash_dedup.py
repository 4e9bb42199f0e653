"""Near-duplicate documents by SimHash, paired exactly with vantage-point trees.

A document's fingerprint takes, for each of 64 bits, the majority over the
XXH64 hashes of its word shingles.  Fingerprints link when few bits differ.

Pairs are found among distinct fingerprints, so exact copies cost nothing.  A
vantage-point tree splits the fingerprint space: each node has a vantage
fingerprint and a radius, and sends what lies within the radius to one side.  By
the triangle inequality a pair can only straddle a node if its outer member lies
less than the link distance beyond the radius, so such members are searched on
both sides.  The top of the tree, fitted on a bounded sample, cuts the search
into shards for Spark; inside a shard the same splits go on until a set is small
enough to compare directly.  The sample only shapes the shards: every fingerprint
is searched, and the pairs are exact whatever the tree looks like.

Defined results: null, empty and blank texts have fingerprint zero and link like
any other.  A text shorter than a shingle counts as one shingle.  Rows with a null
doc_id keep their fingerprint but link nothing; their component is null if no
other row has that fingerprint.  ``one_of_each`` goes by rows instead of ids, so it
finds copies among rows without a doc_id, or with a repeated one, as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwise.llm.ordering import numbered_documents
from sparkwise.llm.storage import stored
from sparkwise.operators.components import connected_components
from sparkwise.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Fingerprints a shard should hold, and fingerprints sampled for each shard to shape the tree.
SHARD_ROWS = 50_000
SAMPLE_PER_SHARD = 200
# The whole sample has about this many at most; beyond it, shards rest on fewer each, and then grow.
MAX_SAMPLE = 200_000
LEAST_PER_SHARD = 8
# Sets of this size are compared directly.
DIRECT_ROWS = 256


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text; A-Z count as a-z."""
    words = text.lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 65536):
        part = words[start : min(start + 65536, count) + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words)))
        hashes = [xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles]
        if not hashes:
            hashes = [xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every document."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [simhash(t.as_py() or b"", shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64))],
                ["doc_id", "fingerprint"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(hashed, "doc_id long, fingerprint long")


def _split(points: np.ndarray, max_bits: int) -> tuple[np.uint64, int, np.ndarray] | None:
    """A vantage fingerprint, a radius and all distances; None if no split would help."""
    vantage = points[len(points) // 2]
    distance = np.bitwise_count(points ^ vantage)
    radius = int(np.median(distance))
    if radius == distance.max():
        radius -= 1
    inner = np.count_nonzero(distance <= radius + max_bits)
    outer = np.count_nonzero(distance > radius)
    if inner > 0.85 * len(points) or not outer:
        return None
    return vantage, radius, distance


class ShardTree:
    """The top of a vantage-point tree: which shards a fingerprint is searched in."""

    def __init__(self, sample: np.ndarray, shards: int, max_bits: int):
        self.max_bits = max_bits
        self.n_shards = 0
        self.root = self._grow(np.sort(sample), max(1, len(sample) // max(1, shards)))

    def _grow(self, points: np.ndarray, enough: int):
        split = _split(points, self.max_bits) if len(points) > max(enough, 2) else None
        if split is None:
            self.n_shards += 1
            return self.n_shards - 1
        vantage, radius, distance = split
        inner, outer = points[distance <= radius], points[distance > radius]
        return vantage, radius, self._grow(inner, enough), self._grow(outer, enough)

    def route(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of (index into ``points``, shard)."""
        rows, shards = [], []
        todo = [(self.root, np.arange(len(points)))]
        while todo:
            node, at = todo.pop()
            if isinstance(node, int):
                rows.append(at)
                shards.append(np.full(len(at), node))
            elif len(at):
                vantage, radius, inner, outer = node
                distance = np.bitwise_count(points[at] ^ vantage)
                todo.append((inner, at[distance <= radius + self.max_bits]))
                todo.append((outer, at[distance > radius]))
        return np.concatenate(rows), np.concatenate(shards)


def _direct_links(points: np.ndarray, at: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, int]]:
    """Groups of linked points: each found group comes with one of its members."""
    while len(at):
        group, at = [at[0]], at[1:]
        k = 0
        while k < len(group) and len(at):
            near = np.bitwise_count(points[at] ^ points[group[k]]) <= max_bits
            if near.any():
                group.extend(at[near])
                at = at[~near]
            k += 1
        if len(group) > 1:
            yield np.array(group[1:]), group[0]


def linked_groups(points: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """For distinct fingerprints, the index of a representative of each one's linked group."""
    parent = np.arange(len(points))

    def top(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    todo = [np.arange(len(points))]
    while todo:
        at = todo.pop()
        split = _split(points[at], max_bits) if len(at) > DIRECT_ROWS else None
        if split is None:
            for members, one in _direct_links(points, at, max_bits):
                for member in members:
                    parent[top(member)] = top(one)
            continue
        _, radius, distance = split
        todo += [at[distance <= radius + max_bits], at[distance > radius]]
    return np.array([top(i) for i in range(len(points))], np.int64)


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (node, other) that connect what is similar, between the ``first_id`` of fingerprints.

    ``prints`` has one row for each distinct ``fingerprint`` and its ``first_id``.
    """
    total = prints.count()
    shards = min(max(-(-total // SHARD_ROWS), 1), MAX_SAMPLE // LEAST_PER_SHARD)
    share = min(SAMPLE_PER_SHARD * shards, MAX_SAMPLE, total) / max(total, 1)
    chosen = F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 40)) <= F.lit(int(share * (1 << 40)))
    sample = prints.where(chosen).select("fingerprint").toPandas()["fingerprint"]
    tree = ShardTree(sample.to_numpy(np.int64).view(np.uint64), shards, max_bits)

    def route(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in frames:
            points = batch.column(0).to_numpy().view(np.uint64)
            rows, shard = tree.route(points)
            yield pa.RecordBatch.from_arrays(
                [*(c.take(pa.array(rows)) for c in batch.columns), pa.array(shard.astype(np.int32))],
                ["fingerprint", "first_id", "shard"],
            )

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        ids = frame["first_id"].to_numpy()
        group = linked_groups(frame["fingerprint"].to_numpy().view(np.uint64), max_bits)
        linked = group != np.arange(len(group))
        return pd.DataFrame({"node": ids[linked], "other": ids[group[linked]]})

    routed = prints.select("fingerprint", "first_id").mapInArrow(
        route, "fingerprint long, first_id long, shard int"
    )
    return routed.groupBy("shard").applyInPandas(link, "node long, other long")


def similar_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """doc_id, fingerprint (signed long) and component_id, the lowest doc_id of its group."""
    by_doc = stored(fingerprints(docs, shingle_words), "fingerprints")
    prints = stored(
        by_doc.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints"
    )
    groups = connected_components(fingerprint_links(prints.where("first_id is not null"), max_bits))
    named = prints.join(groups, F.col("first_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    return by_doc.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each similar group: the one that is stored first.

    Every row is a document of its own, whether it has a doc_id or shares one with others.
    """
    rows = numbered_documents(docs)
    groups = similar_documents(rows.select(F.col("row_no").alias("doc_id"), "doc.text"), shingle_words, max_bits)
    gone = groups.where("doc_id != component_id").select(F.col("doc_id").alias("row_no"))
    return rows.join(gone, "row_no", "left_anti").select("doc.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the lowest doc_id of its group."""
    found = similar_documents(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
