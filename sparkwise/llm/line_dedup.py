"""Near-duplicate lines, found by an exact set-similarity join.

A line is the set of its lower-cased words.  A line goes if an earlier one
(lower doc_id, or the same document and higher up) has the same words or a
Jaccard similarity of ``MIN_SIMILARITY`` or more.  Steps:

1. Count words over the whole corpus in a fixed number of hash slots and sort
   each line's words by that count, rarest first.  Any fixed order keeps the
   join exact; a good one keeps it small.
2. Lines with equal sets collapse into their first occurrence.
3. Similar sets must share a word of their prefixes, the first
   ``n - ceil(s * n) + 1`` words.  Candidates meet on such a word and pass the
   length filter, the positional filter and a bound from 128 parity bits.
4. Candidates connect the sets into components: those that are clearly alike by their
   bits as they are, the others if their whole word sets are similar.
5. Within a component each two sets are compared in full, once, and their links added up.

Near copies of one text are connected over one of them, so no group is expanded into
a table of all its pairs, and no link is lost.

Defined results: lines without a word (blank lines) always stay, as do all lines
of rows whose doc_id is null.  A null text has no lines.  Of repeated lines, the
first stays.  Rows that share a doc_id count as one document.  Only
``without_repeated_lines`` goes by rows instead of ids: it takes every row as a
document of its own, in the order in which the rows are stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwise.llm.ordering import numbered_documents
from sparkwise.llm.storage import stored
from sparkwise.llm.words import HAS_WORD, evaluated_here
from sparkwise.operators.components import connected_components
from sparkwise.sources.tables import read_table

MIN_SIMILARITY = 0.8
# Slots of the word counts: their number is fixed, so the counts always fit a broadcast.
SLOT_BITS = 18
COUNT_SLOTS = 1 << SLOT_BITS
BLOCK_SLOTS = 1 << 12
# Parity bits tell unlike sets apart while a match may differ in no more words than this.
MAX_TELLING_DIFFERENCE = 48
# Sets are grouped without a look at their words if the bits show at most this share of the words that may differ.
CLEARLY_ALIKE = 0.8

LINES = (
    "doc_id long, line_no int, again boolean, set_key long, n int, bits_a long, bits_b long, "
    "unique_words int, words array<long>"
)
# Prefix rows go to every other machine, so two small numbers share a column: word and set size.
ROW = ["word_size", "pos", "set_key", "bits_a", "bits_b"]
# Per set: its number of links, its first line, the document of one set that all linked ones
# lead to, and the earliest similar line before its own.
LINKS = "set_key long, links long, doc_id long, line_no int, lead_doc long, match_doc long, match_line int"
# Bytes of text and pairs that one step of the Python workers handles at once.
CHUNK_BYTES = 1 << 17
PAIRS_A_BATCH = 2_000_000
SETS_A_BATCH = 200_000
# Sets of one component that meet in one task; more are cut into blocks.
GROUP_ROWS = 2000
# Hash slots that tell which sets are in a candidate pair: a fixed number, so they always fit a broadcast.
LINE_SLOTS = 1 << 21
# A dictionary with room for all words of a file halves the space that word sets take.
SMALL_FILES = {"parquet.dictionary.page.size": str(8 << 20), "compression": "zstd"}


def _mixed(codes: np.ndarray) -> np.ndarray:
    x = (codes ^ (codes >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _letter_codes() -> np.ndarray:
    """A number for each byte: zero for white space, the same for a capital and its small letter."""
    codes = _mixed(np.arange(1, 257, dtype=np.uint64))
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[list(b" \t\n\v\f\r")] = 0
    return codes


LETTER_CODES = _letter_codes()
# An odd number and its inverse modulo 2**64, for a polynomial hash that does not depend on a word's place.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.multiply.accumulate(np.full(n, x, np.uint64)) for x in (BASE, INVERSE))


# Enough for most chunks; a longer text gets its own.
POWERS = _powers(2 * CHUNK_BYTES)


def word_hashes(data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts in the bytes ``data``, and its 64-bit hash.

    ``texts`` says where each text starts: no word goes on into the next text.
    """
    codes = LETTER_CODES.take(data)
    inside = codes != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    texts = texts[texts < len(data)]
    begins[texts] = inside[texts]
    starts = np.flatnonzero(begins)
    if len(starts) == 0:
        return starts, np.zeros(0, np.uint64)
    powers, inverses = POWERS if len(data) <= len(POWERS[0]) else _powers(len(data))
    codes *= powers[: len(data)]
    sums = np.add.reduceat(codes, starts) * inverses[starts]
    return starts, _mixed(sums)


def text_chunks(batch: pa.RecordBatch, column: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``CHUNK_BYTES``: their rows, their bytes and the start of each text."""
    texts = batch.column(column)
    if len(texts) == 0 or texts.buffers()[2] is None:
        return
    wide = pa.types.is_large_binary(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + CHUNK_BYTES, "right")) - 1)
        yield slice(low, high), data[offsets[low] : offsets[high]], offsets[low:high] - offsets[low]
        low = high


def word_slot_counts(docs: DataFrame) -> np.ndarray:
    """Occurrences of all words, added up in ``COUNT_SLOTS`` hash slots.

    Counts travel in blocks of ``BLOCK_SLOTS`` slots, one row each.
    """

    def blocks(numbers: list[int], counts: list[np.ndarray]) -> pa.RecordBatch:
        packed = pa.array([c.tobytes() for c in counts], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), packed], ["block", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNT_SLOTS, np.int64)
        for batch in batches:
            for _, data, texts in text_chunks(batch, 0):
                _, hashes = word_hashes(data, texts)
                np.add.at(counts, (hashes % COUNT_SLOTS).view(np.int64), 1)
        yield blocks(list(range(COUNT_SLOTS // BLOCK_SLOTS)), list(counts.reshape(-1, BLOCK_SLOTS)))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[block] = sums.get(block, 0) + np.frombuffer(packed, np.int64)
        yield blocks(list(sums), list(sums.values()))

    schema = "block int, counts binary"
    texts = docs.where("text is not null").select(F.col("text").cast("binary"))
    found = texts.mapInArrow(count, schema).repartition("block").mapInArrow(add_up, schema)
    counts = np.zeros((COUNT_SLOTS // BLOCK_SLOTS, BLOCK_SLOTS), np.int64)
    for block, packed in found.collect():
        counts[block] = np.frombuffer(packed, np.int64)
    return counts.reshape(-1)


class RarityCodes:
    """Turns word hashes into codes of the same 64 bits that sort by rarity.

    The upper bits are the rank of the word's slot, which stands for the lower bits of the hash.
    The upper half of a code is enough to find candidates; only whole codes tell words apart.
    """

    def __init__(self, counts: np.ndarray):
        self.ranks = np.empty(COUNT_SLOTS, np.uint32)
        self.ranks[np.argsort(counts, kind="stable")] = np.arange(COUNT_SLOTS, dtype=np.uint32)
        # Words with lower codes occur once in the corpus.
        self.first_shared = int(np.count_nonzero(counts <= 1)) << (64 - SLOT_BITS)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        ranks = self.ranks[hashes % COUNT_SLOTS].astype(np.uint64)
        return ranks << np.uint64(64 - SLOT_BITS) | hashes >> np.uint64(SLOT_BITS)


def _lines_of(data: np.ndarray, texts: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines that hold a word: the index of their text, their number in it, and how many words they have."""
    newlines = np.flatnonzero(data == ord("\n"))
    begins = np.unique(np.concatenate([texts, newlines + 1]))
    sizes = np.diff(np.searchsorted(starts, begins), append=len(starts))
    begins, sizes = begins[sizes > 0], sizes[sizes > 0]
    text = np.searchsorted(texts, begins, "right") - 1
    numbers = np.searchsorted(newlines, begins) - np.searchsorted(newlines, texts[text])
    return text, numbers, sizes


def _line_table(
    docs: np.ndarray, ids: np.ndarray, numbers: np.ndarray, sizes: np.ndarray, codes: np.ndarray, first_shared: int
) -> pa.RecordBatch:
    """Sets of many lines at once: ``codes`` holds their words one line after the other."""
    line = np.repeat(np.arange(len(sizes), dtype=np.uint64) << np.uint64(32), sizes)
    places = line | codes >> np.uint64(32)
    order = np.argsort(places)
    if ((np.diff(places[order]) == 0) & (np.diff(codes[order]) != 0)).any():
        # Different words of a line share the upper half of their codes.
        order = np.lexsort((codes, line))
    places, codes = places[order], codes[order]
    first = np.ones(len(codes), bool)
    first[1:] = (places[1:] != places[:-1]) | (codes[1:] != codes[:-1])
    places, codes = places[first], codes[first]
    ends = np.append(0, np.cumsum(np.bincount((places >> np.uint64(32)).astype(np.int64)))).astype(np.int32)
    starts = ends[:-1]
    mixed = _mixed(codes)
    keys = np.add.reduceat(mixed, starts)
    again = np.zeros(len(sizes), bool)
    by_key = np.lexsort((numbers, keys, docs))
    again[by_key[1:]] = (keys[by_key[1:]] == keys[by_key[:-1]]) & (
        docs[by_key[1:]] == docs[by_key[:-1]]
    )
    bit = np.uint64(1) << (mixed & np.uint64(63))
    # All ones for half of the words, zero for the others.
    half = np.uint64(0) - (mixed >> np.uint64(6) & np.uint64(1))
    bits_b = np.bitwise_xor.reduceat(bit & half, starts)
    once = (codes < np.uint64(first_shared)).astype(np.int32)
    columns = {
        "doc_id": pa.array(ids),
        "line_no": pa.array(numbers.astype(np.int32)),
        "again": pa.array(again),
        "set_key": pa.array(keys.view(np.int64)),
        "n": pa.array(np.diff(ends)),
        "bits_a": pa.array(np.bitwise_xor.reduceat(bit, starts).view(np.int64)),
        "bits_b": pa.array(bits_b.view(np.int64)),
        "unique_words": pa.array(np.add.reduceat(once, starts).astype(np.int32)),
        "words": pa.ListArray.from_arrays(pa.array(ends), pa.array(codes.view(np.int64))),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def word_sets(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """One row per line with a word: its words as codes, rarest first, and their summary.

    ``again`` marks lines whose set has come before in the same text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(RarityCodes(counts))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity = shared.value
        for batch in batches:
            for rows, data, texts in text_chunks(batch, 1):
                starts, hashes = word_hashes(data, texts)
                if len(starts):
                    text, numbers, sizes = _lines_of(data, texts, starts)
                    ids = batch.column(0).to_numpy()[rows][text]
                    yield _line_table(text, ids, numbers, sizes, rarity.of(hashes), rarity.first_shared)

    texts = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary")
    )
    return texts.mapInArrow(read, LINES)


def _needed(total: np.ndarray, similarity: float) -> np.ndarray:
    """Common words that two sets need which have ``total`` words together."""
    return np.ceil(total * similarity / (1 + similarity) - 1e-9).astype(np.int64)


class _Leads:
    """Which of many rows lead to the same one, over the pairs joined so far."""

    def __init__(self, n: int):
        self.of = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        of = self.of
        while (of[a] != of[b]).any():
            np.minimum.at(of, np.maximum(of[a], of[b]), np.minimum(of[a], of[b]))
            while (of[of] != of).any():
                of[:] = of[of]


def _differing_bits(bits_a: np.ndarray, bits_b: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``bits_a`` has the parity of all words, ``bits_b`` that of half of them: together 128 bits."""
    half = bits_b[a] ^ bits_b[b]
    return np.bitwise_count(bits_a[a] ^ bits_a[b] ^ half).astype(np.int64) + np.bitwise_count(half)


class _Rows:
    """Prefix rows of whole word groups, in the order of word and set size."""

    def __init__(self, table: pa.Table, similarity: float):
        self.similarity = similarity
        self.word_size, self.pos, self.key = (table[name].to_numpy() for name in ROW[:3])
        self.n = self.word_size & 0xFFFFFFFF
        # Bits are counted right in unsigned numbers only.
        self.bits_a, self.bits_b = (table[name].to_numpy().view(np.uint64) for name in ROW[3:])

    def may_match(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The pairs that pass the positional and parity-bit filters, and which are clearly alike."""
        n, m, i, j = self.n[a], self.n[b], self.pos[a], self.pos[b]
        needed = _needed(n + m, self.similarity)
        # Words before the shared one may be common too; those after it are at most the shorter rest.
        at = np.flatnonzero(np.minimum(i, j) + np.minimum(n - i, m - j) >= needed)
        a, b, may_differ = a[at], b[at], (n + m - 2 * needed)[at]
        differ = _differing_bits(self.bits_a, self.bits_b, a, b)
        fits = np.flatnonzero((differ <= may_differ) & (self.key[a] != self.key[b]))
        may_differ, differ = may_differ[fits], differ[fits]
        clearly = (may_differ <= MAX_TELLING_DIFFERENCE) & (differ <= CLEARLY_ALIKE * may_differ)
        return a[fits], b[fits], clearly

    def pairs(self, a: np.ndarray, b: np.ndarray, alike: bool) -> pa.RecordBatch:
        a, b = self.key[a], self.key[b]
        arrays = [np.maximum(a, b), np.minimum(a, b), np.full(len(a), alike)]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in arrays], ["node", "other", "alike"])

    def candidates(self) -> Iterator[pa.RecordBatch]:
        """Pairs that connect every two sets which may be similar, directly or over others."""
        leads = _Leads(len(self.n))
        # A set meets those of its word that are not longer, from the shortest that can be similar.
        shortest = np.ceil(self.similarity * self.n - 1e-9).astype(np.int64)
        start = np.searchsorted(self.word_size, self.word_size - self.n + shortest)
        before = np.arange(len(start)) - start
        ends = np.cumsum(before)
        low = 0
        while low < len(ends):
            high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + PAIRS_A_BATCH)))
            n = before[low:high]
            a = np.repeat(np.arange(low, high), n)
            b = np.repeat(start[low:high] - np.cumsum(n) + n, n) + np.arange(len(a))
            a, b, clearly = self.may_match(a, b)
            leads.join(a[clearly], b[clearly])
            apart = leads.of[a] != leads.of[b]
            yield self.pairs(a[apart], b[apart], False)
            low = high
        led = np.flatnonzero(leads.of != np.arange(len(leads.of)))
        yield self.pairs(led, leads.of[led], True)


def candidate_pairs(rows: DataFrame, similarity: float) -> DataFrame:
    """Sets (node, other) that share a prefix word and pass the filters; ``alike`` ones need no proof to be grouped."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, lambda batch: batch["word_size"].to_numpy() >> 32):
            yield from _Rows(table, similarity).candidates()

    by_word = rows.select(*ROW).repartition(F.shiftright("word_size", 32)).sortWithinPartitions("word_size")
    found = by_word.mapInArrow(meet, "node long, other long, alike boolean")
    return found.groupBy("node", "other").agg(F.max("alike").alias("alike"))


def first_lines(lines: DataFrame) -> DataFrame:
    """Where each distinct word set comes first (set_key, doc_id, line_no), and if it is ``copied``."""
    return lines.groupBy("set_key").agg(
        F.min_by("line_no", F.when(~F.col("again"), F.col("doc_id"))).alias("line_no"),
        F.min("doc_id").alias("doc_id"),
        (F.count("*") > 1).alias("copied"),
    )


def _two_in_one(upper: Column, lower: Column) -> Column:
    """Two 32-bit numbers, the second not negative, in one long."""
    return F.shiftleft(upper.cast("long"), 32).bitwiseOR(lower.cast("long"))


def prefixes(lines: DataFrame, similarity: float) -> DataFrame:
    """Each line's prefix as upper halves of codes, without the words that occur once: they can match nothing."""
    length = F.col("n") - F.ceil(similarity * F.col("n") - 1e-9).cast("int") + 1
    shared = F.slice("words", F.col("unique_words") + 1, F.greatest(length - F.col("unique_words"), F.lit(0)))
    shared = F.transform(shared, lambda word: F.shiftright(word, 32).cast("int"))
    columns = ["set_key", "doc_id", "line_no", "n", "bits_a", "bits_b", "unique_words"]
    return lines.where("not again").select(*columns, shared.alias("prefix")).where(F.size("prefix") > 0)


def prefix_rows(prefixes: DataFrame) -> DataFrame:
    """One row per line and word of its prefix."""
    return prefixes.select("*", F.posexplode("prefix").alias("k", "word")).select(
        _two_in_one(F.col("word"), F.col("n")).alias("word_size"),
        (F.col("k") + F.col("unique_words")).alias("pos"),
        "set_key",
        "bits_a",
        "bits_b",
    )


def _sets_in(pairs: DataFrame, lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """Every word set of ``pairs`` once, with its words and where it comes first."""
    asked = pairs.select(F.explode(F.array("node", "other")).alias("set_key")).distinct()
    # Slots pick a few sets too many, but keep most word lists out of the shuffle of the joins.
    slot = F.pmod(F.xxhash64("set_key"), F.lit(LINE_SLOTS)).alias("slot")
    slots = F.broadcast(asked.select(slot).distinct())
    near = lines.where("not again").select("*", slot).join(slots, "slot", "left_semi").drop("slot", "again", "unique_words")
    first = firsts.join(asked, "set_key", "left_semi").select("set_key", "doc_id", "line_no")
    return near.join(first, ["set_key", "doc_id", "line_no"], "left_semi").dropDuplicates(["set_key"])


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose whole word sets are similar enough."""
    left = sets.select(F.col("set_key").alias("node"), F.col("words").alias("a"))
    right = sets.select(F.col("set_key").alias("other"), F.col("words").alias("b"))
    common = F.size(F.array_intersect("a", "b"))
    similar = common >= similarity * (F.size("a") + F.size("b") - common) - 1e-9
    return pairs.join(left, "node").join(right, "other").where(similar).select("node", "other")


class _Sets:
    """Distinct word sets of whole groups, in the order of their first lines."""

    def __init__(self, table: pa.Table, similarity: float):
        self.similarity = similarity
        table = table.sort_by([(c, "ascending") for c in ("group", "doc_id", "line_no")])
        self.group, self.block, self.n, self.across = (table[c].to_numpy() for c in ("group", "block", "n", "across"))
        self.component = table["component"].to_numpy()
        self.key, self.doc_id, self.line_no = (table[c].to_numpy() for c in ("set_key", "doc_id", "line_no"))
        self.bits_a, self.bits_b = (table[c].to_numpy().view(np.uint64) for c in ("bits_a", "bits_b"))
        codes = table["words"].combine_chunks().flatten().to_numpy()
        self.at = np.cumsum(self.n) - self.n
        self.codes = np.unique(codes, return_inverse=True)[1]
        self.places = np.sort(np.repeat(np.arange(len(self.n)), self.n) << 32 | self.codes)

    def likely_pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (later, earlier) of a group that set sizes and parity bits let pass."""
        earlier = np.arange(len(self.n)) - np.searchsorted(self.group, self.group)
        ends = np.cumsum(earlier)
        low = 0
        while low < len(ends):
            high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + SETS_A_BATCH)))
            n = earlier[low:high]
            a = np.repeat(np.arange(low, high), n)
            b = a - 1 - (np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n))
            total = self.n[a] + self.n[b]
            needed = _needed(total, self.similarity)
            fits = np.minimum(self.n[a], self.n[b]) >= needed
            fits &= _differing_bits(self.bits_a, self.bits_b, a, b) <= total - 2 * needed
            fits &= (self.component[a] == self.component[b]) & (~self.across[a] | (self.block[a] != self.block[b]))
            yield a[fits], b[fits]
            low = high

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words of each set ``a`` are in ``b``."""
        n = self.n[a]
        pair = np.repeat(np.arange(len(a)), n)
        code = self.codes[np.arange(len(pair)) + np.repeat(self.at[a] - np.cumsum(n) + n, n)]
        wanted = b[pair] << 32 | code
        found = np.minimum(np.searchsorted(self.places, wanted), len(self.places) - 1)
        return np.bincount(pair[self.places[found] == wanted], minlength=len(a))

    def links(self) -> pa.RecordBatch:
        """The columns ``LINKS`` of the sets that have links."""
        count, leads = np.zeros(len(self.n), np.int64), _Leads(len(self.n))
        first = np.arange(len(self.n))
        for a, b in self.likely_pairs():
            linked = self.common(a, b) >= _needed(self.n[a] + self.n[b], self.similarity)
            a, b = a[linked], b[linked]
            count += np.bincount(a, minlength=len(count)) + np.bincount(b, minlength=len(count))
            np.minimum.at(first, a, b)
            leads.join(a, b)
        at = np.flatnonzero(count)
        match, none = first[at], first[at] == at
        columns = [self.key[at], count[at], self.doc_id[at], self.line_no[at], self.doc_id[leads.of[at]]]
        columns = [pa.array(c) for c in columns] + [pa.array(c[match], mask=none) for c in (self.doc_id, self.line_no)]
        return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in LINKS.split(", ")])


def _whole_groups(
    batches: Iterator[pa.RecordBatch], group_of: Callable[[pa.RecordBatch], np.ndarray]
) -> Iterator[pa.Table]:
    """Tables that hold every group they touch as a whole; the batches are in the order of ``group_of``."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        groups = group_of(batch)
        if len(groups) == 0:
            continue
        # The last group may go on in the next batch.
        cut = int(np.searchsorted(groups, groups[-1]))
        if waiting and (cut or last != groups[-1]):
            yield pa.Table.from_batches([*waiting, batch.slice(0, cut)])
            waiting = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        waiting.append(batch.slice(cut))
        last = groups[-1]
    if waiting:
        yield pa.Table.from_batches(waiting)


def _dealt(sets: DataFrame) -> DataFrame:
    """``sets`` (component, set_key, ...) in groups that hold all pairs of a component between them.

    A large component is cut into blocks, and each two blocks meet in a group of their
    own (``across``), so no task gets all its pairs.
    """
    blocks = F.ceil(F.count(F.lit(1)) / GROUP_ROWS).cast("int").alias("blocks")
    large = sets.groupBy("component").agg(blocks).where("blocks > 1")
    own = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int").alias("block")
    placed = sets.join(large, "component", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).select("*", own)
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    group = F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("group")
    dealt = met.select("*", group, (F.col("block") != F.col("other")).alias("across")).drop("other", "blocks")
    return dealt.repartition("group").sortWithinPartitions("group")


def set_links(lines: DataFrame, firsts: DataFrame, similarity: float) -> DataFrame:
    """Links of distinct word sets, added up per set and group: the columns ``LINKS``.

    Candidates first connect the sets into components.  Within these, each two sets are
    compared once, so a whole set travels once and not with each of its words.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, lambda batch: batch["group"].to_numpy()):
            yield _Sets(table, similarity).links()

    rows = prefix_rows(prefixes(lines, similarity).join(firsts, ["set_key", "doc_id", "line_no"], "left_semi"))
    pairs = stored(candidate_pairs(rows, similarity), "line_pairs")
    sets = stored(_sets_in(pairs, lines, firsts), "paired_sets")
    edges = pairs.where("alike").select("node", "other").unionByName(_similar(pairs.where("not alike"), sets, similarity))
    found = connected_components(edges)
    lowest = found.select(F.col("component").alias("node"), "component").distinct()
    components = found.unionByName(lowest).withColumnRenamed("node", "set_key")
    return _dealt(stored(sets.join(components, "set_key"), "set_components")).mapInArrow(compare, LINKS)


def _compared(docs: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All lines as word sets, the first line of each set, and the links of ``set_links``."""
    docs = docs.select("doc_id", "text")
    lines = stored(word_sets(docs, word_slot_counts(docs)), "line_sets", **SMALL_FILES)
    firsts = stored(first_lines(lines), "first_lines")
    return lines, firsts, stored(set_links(lines, firsts, similarity), "set_links")


def repeated_lines(docs: DataFrame, similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Every line that goes: doc_id, line_no (from 0), and an earlier line that it resembles."""
    return _repeated(*_compared(docs, similarity))


def document_links(lines: DataFrame, firsts: DataFrame, found: DataFrame) -> DataFrame:
    """Per document with a repeated or similar line: doc_id, n_links and class_id.

    ``n_links`` adds up, over the document's distinct word sets, how many other sets of the
    corpus resemble each.  ``class_id`` is the lowest doc_id that equal and similar lines lead to.
    """
    sums = found.groupBy("set_key").agg(F.sum("links").alias("links"))
    own = lines.where("not again").select("doc_id", "set_key")
    counts = own.join(sums, "set_key").groupBy("doc_id").agg(F.sum("links").alias("n_links"))
    copies = own.join(firsts.where("copied").select("set_key", F.col("doc_id").alias("other")), "set_key")
    edges = found.select(F.col("doc_id").alias("node"), F.col("lead_doc").alias("other")).unionByName(copies.select(F.col("doc_id").alias("node"), "other"))
    classes = connected_components(edges).select(F.col("node").alias("doc_id"), F.col("component").alias("class_id"))
    return counts.join(classes, "doc_id", "full")


def _repeated(lines: DataFrame, firsts: DataFrame, found: DataFrame) -> DataFrame:
    match = F.struct(F.col("match_doc").alias("doc_id"), F.col("match_line").alias("line_no"))
    similar = found.where("match_doc is not null").groupBy("set_key").agg(F.min(match).alias("match"))
    at = [F.col("doc_id").alias("later_doc"), F.col("line_no").alias("later_line")]
    sets = firsts.select("set_key", "copied", *at).join(similar, "set_key", "left")
    # Most lines are unique and go nowhere.
    sets = sets.where("copied or match is not null")
    is_first = (F.col("doc_id") == F.col("later_doc")) & (F.col("line_no") == F.col("later_line"))
    first = F.struct(F.col("later_doc").alias("doc_id"), F.col("later_line").alias("line_no"))
    return (
        lines.select("doc_id", "line_no", "set_key")
        .join(sets, "set_key")
        .withColumn("match", F.coalesce("match", F.when(~is_first, first)))
        .where("match is not null")
        .select(
            "doc_id",
            "line_no",
            F.col("match.doc_id").alias("match_doc_id"),
            F.col("match.line_no").alias("match_line_no"),
        )
    )


def without_repeated_lines(docs: DataFrame, similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``docs`` less the lines that repeat earlier ones; a text left without a word goes too.

    Documents that lose no line stay as they are, blank ones included.  A column
    ``n_chars`` is brought up to date.
    """
    rows = numbered_documents(docs)
    gone = (
        repeated_lines(rows.select(F.col("row_no").alias("doc_id"), "doc.text"), similarity)
        .groupBy(F.col("doc_id").alias("row_no"))
        .agg(F.collect_set("line_no").alias("gone"))
    )
    joined = rows.join(gone, "row_no", "left")
    lines = F.split("doc.text", "\n")
    numbers = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    cut = F.array_join(F.transform(numbers, lambda i: F.get("lines", i)), "\n")
    text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(cut)
    kept = joined.withColumn("lines", lines).withColumn("new_text", text)
    has_text = F.col("gone").isNull() | F.col("new_text").rlike(HAS_WORD)
    kept = kept.withColumn("stays", evaluated_here(has_text)).where("stays")
    changed = {"text": F.col("new_text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("new_text").cast(docs.schema["n_chars"].dataType)
    return kept.select(
        *[changed.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns]
    )


def repeated_lines_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its class and links, how many of its lines go, which, and the earlier lines they resemble."""
    return lines_by_document(read_table(spark, data_dir, "documents"))


def lines_by_document(docs: DataFrame, similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``repeated_lines`` and ``document_links`` of every document; one without links is its own class."""
    compared = _compared(docs, similarity)
    links = document_links(*compared)
    gone = (
        _repeated(*compared)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("line_no", "match_doc_id", "match_line_no"))).alias("removed"))
    )
    return (
        docs.select("doc_id")
        .join(gone, "doc_id", "left")
        .join(links, "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce("class_id", "doc_id").alias("class_id"),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"),
            F.coalesce("removed", F.array().cast("array<struct<line_no:int,match_doc_id:bigint,match_line_no:int>>")).alias("removed"),
        )
    )
