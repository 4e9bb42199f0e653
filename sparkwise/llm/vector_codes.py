"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

All numbers are integers, so the codes don't depend on how the rows are dealt out.
The nearest entry is found by Orchard's search.  Every entry has a list of all entries
in order of their distance from it.  A part starts at some entry and walks down that
entry's list; at a closer entry it goes on with that one's list.  Entries already
compared are marked and skipped.  It stops at the first entry more than twice as far
away as the part: by the triangle inequality, no closer one can follow.

The codebooks have a fixed size and are trained in rounds over all vectors.  Each task
adds up its own vectors, so only sums per entry travel.

Defined results: rows are dropped if their vector is null or empty, holds a null or a
non-finite component, or isn't as long as that of the smallest id.  Rows without an id
are encoded but start no codebook entry.  Components beyond +-2^18 count as that limit,
so that sums fit 64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwise.llm.storage import stored
from sparkwise.sources.tables import read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
LIMIT = 2.0**18
SEARCHED_AT_ONCE = 4096


class Codebook:
    """Entries (k x width) of one part position, with every entry's neighbours by distance."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        gaps = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        self.neighbours = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.neighbours, axis=1)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of and squared distance to the nearest entry of each part; ties go to the lower index."""
        found = [self._search(parts[i : i + SEARCHED_AT_ONCE]) for i in range(0, len(parts), SEARCHED_AT_ONCE)]
        return tuple(np.concatenate(x) for x in zip(*found))

    def _search(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n, k = len(parts), len(self.entries)
        best, place = np.zeros(n, np.int64), np.zeros(n, np.int64)
        far = ((parts - self.entries[0]) ** 2).sum(axis=1)
        visited = np.zeros((n, k), bool)
        visited[:, 0] = True
        rows = np.arange(n)
        while len(rows):
            at = place[rows]
            rows = rows[at < k]
            at = place[rows]
            rows = rows[self.gaps[best[rows], at] <= 4 * far[rows]]
            entry = self.neighbours[best[rows], place[rows]]
            place[rows] += 1
            new = ~visited[rows, entry]
            some, entry = rows[new], entry[new]
            visited[some, entry] = True
            distance = ((parts[some] - self.entries[entry]) ** 2).sum(axis=1)
            closer = (distance < far[some]) | ((distance == far[some]) & (entry < best[some]))
            some = some[closer]
            best[some], far[some], place[some] = entry[closer], distance[closer], 0
        return best, far


def _usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def _scaled(vectors: pa.Array, parts: int) -> np.ndarray:
    """The vectors as integers, cut into parts: n x parts x width."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * np.clip(flat, -LIMIT, LIMIT)).astype(np.int64).reshape(len(vectors), parts, -1)


def _moved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks (part x entry x component) after one round: means of the parts at each entry."""
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searched = [Codebook(book) for book in books]
        sums, counts = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            scaled = _scaled(batch.column(0), parts)
            for p, book in enumerate(searched):
                nearest, _ = book.nearest(scaled[:, p]) if len(scaled) else (np.empty(0, np.int64), None)
                np.add.at(sums[p], nearest, scaled[:, p])
                counts[p] += np.bincount(nearest, minlength=entries)
        used = np.argwhere(np.repeat(counts[:, :, None], width, axis=2))
        p, e, c = used.T
        columns = [p, e, c, sums[p, e, c], counts[p, e]]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["part", "entry", "component", "total", "n"])

    sums = vectors.select("embedding").mapInArrow(
        add_up, "part long, entry long, component long, total long, n long"
    )
    means = sums.groupBy("part", "entry", "component").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    moved = books.copy()
    # At most one row for each number in the codebooks.
    for row in means.toLocalIterator():
        moved[row.part, row.entry, row.component] = row.total // row.n
    return moved


def trained_codebooks(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> np.ndarray:
    """Codebooks (part x entry x component) for ``vectors`` (vec_id, embedding).

    They start from the vectors of the smallest ids and move ``rounds`` times.
    """
    first = vectors.where("vec_id is not null").orderBy("vec_id", "embedding").limit(entries)
    start = [row.embedding for row in first.select("embedding").collect()]
    if not start:
        return np.zeros((parts, 0, 0), np.int64)
    if len(start[0]) % parts:
        raise ValueError(f"vectors of {len(start[0])} components can't be cut into {parts} equal parts")
    same = [vector for vector in start if len(vector) == len(start[0])]
    books = _scaled(pa.array(same, pa.list_(pa.float64())), parts).transpose(1, 0, 2)
    vectors = vectors.where(F.size("embedding") == len(start[0]))
    for _ in range(rounds):
        books = _moved(vectors, books)
    return books


def encoded_vectors(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id, label, code`` (one byte for each part) and ``error`` (squared distance) of every usable vector."""
    parts, entries, width = books.shape

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searched = [Codebook(book) for book in books]
        for batch in batches:
            if batch.num_rows:
                scaled = _scaled(batch.column(2), parts)
                found = [book.nearest(scaled[:, p]) for p, book in enumerate(searched)]
                codes = np.stack([code for code, _ in found], axis=1).astype(np.uint8)
                errors = np.sum([far for _, far in found], axis=0)
                columns = [*batch.columns[:2], pa.array(map(bytes, codes), pa.binary()), pa.array(errors)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    if entries > 256:
        raise ValueError("a code has one byte for each part, so at most 256 entries")
    vectors = rows.where(_usable(F.col("embedding")) & (F.size("embedding") == parts * width))
    types = dict(rows.dtypes)
    return vectors.select("vec_id", "label", "embedding").mapInArrow(
        encode, f"vec_id {types['vec_id']}, label {types['label']}, code binary, error long"
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes and errors of all vectors, the error of all vectors with the same label, and the codebooks' digest."""
    rows = read_table(spark, data_dir, "embeddings")
    books = trained_codebooks(rows.where(_usable(F.col("embedding"))))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    codes = stored(encoded_vectors(rows, books), "vector_codes")
    labels = stored(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label_errors")
    return codes.join(labels, codes.label.eqNullSafe(labels.label)).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
