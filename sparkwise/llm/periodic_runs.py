"""Periodic runs of words: stretches that repeat a block of words again and again.

Every text gets a dictionary of basic factors: for each power of two, equal stretches
of that many words share a name, built from the names of their halves.  Where a factor
comes again within its own length, the distance to the next occurrence proposes a
period.  Successive positions with one distance form a progression: it spans the whole
run and cannot be extended on either side.  A period of ``q`` words shows at every
factor length of at least ``q``; runs are taken from the shortest, so each comes once.

Factors that occur once are dropped before the next length, so ordinary text costs
little more than its pairs of words.  A null text has no words and no runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 6
LEAST_PERIODS = 4
# Texts are searched together up to so many bytes; a longer one is searched alone.
BYTES_AT_ONCE = 4_000_000
RUNS = "array<struct<start:long,length:long,period:long>>"


def _names(keys: np.ndarray) -> np.ndarray:
    """Equal numbers for equal keys, from 0; -1 for keys that occur once."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    alone = new & np.append(new[1:], True)
    names = np.empty(len(keys), np.int64)
    names[order] = np.where(alone, -1, np.cumsum(new) - 1)
    return names


def find_runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """All runs in a row of word numbers, as rows (start, length, period) in that order.

    A run is a stretch whose smallest period fits into it ``least_periods`` times (3 or
    more), of ``least_words`` words or more, that no neighbouring word extends.
    """
    found = [np.empty((0, 3), np.int64)]
    at, names, length = np.arange(len(words)), _names(words), 1
    while True:
        at, names = at[names >= 0], names[names >= 0]
        if not len(at):
            break
        order = np.argsort(names, kind="stable")
        same = names[order][1:] == names[order][:-1]
        step = np.zeros(len(at), np.int64)
        step[order[:-1][same]] = np.diff(at[order])[same]
        # Distances up to half the length have shown at a shorter factor.
        near = (step <= length) & (2 * step > length)
        start, period = at[near], step[near]
        first = np.ones(len(start), bool)
        first[1:] = (np.diff(start) != 1) | (np.diff(period) != 0)
        last = np.append(first[1:], True)[: len(start)]
        start, end, period = start[first], start[last] + length + period[last], period[first]
        long_enough = end - start >= np.maximum(least_words, least_periods * period)
        found.append(np.stack([start, end - start, period], axis=1)[long_enough])

        whole = np.full(len(words) + length, -1, np.int64)
        whole[at] = names
        pair = whole[at + length]
        at, names, pair = at[pair >= 0], names[pair >= 0], pair[pair >= 0]
        names = _names(names * (len(words) + 1) + pair)
        length *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeats(runs: np.ndarray, n_words: int) -> np.ndarray:
    """Marks the words that some run contains after its first period."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def _searched(texts: list[bytes]) -> tuple[list[int], list[np.ndarray], list[str]]:
    """Number of words, runs, and text without repeats, of each text."""
    words = [text.split() for text in texts]
    # Word numbers of all texts in one row; a number of its own ends each text.
    codes, numbers, fresh = {}, [], count()
    for row in words:
        numbers += map(codes.setdefault, row, fresh)
        numbers.append(next(fresh))
    numbers = np.array(numbers, np.int64)
    runs = find_runs(numbers)
    starts = np.cumsum([0, *(len(row) + 1 for row in words)])
    bounds = np.searchsorted(runs[:, 0], starts)
    n_words, own_runs, left = [], [], []
    for row, start, low, high in zip(words, starts, bounds, bounds[1:]):
        own = runs[low:high] - [start, 0, 0]
        if len(own):
            row = [word for word, again in zip(row, repeats(own, len(row))) if not again]
        n_words.append(int(starts[len(n_words) + 1] - start - 1))
        own_runs.append(own)
        left.append(b" ".join(row).decode())
    return n_words, own_runs, left


def without_periodic_runs(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_words, its runs, and the text without their repeats.

    The collapsed text keeps the first period of every run; its words are joined by
    single spaces.  Runs are in order of their start, then their period.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum([len(text.as_buffer() or b"") if text.is_valid else 0 for text in batch.column(1)])
            start = 0
            while start < batch.num_rows:
                limit = BYTES_AT_ONCE + (sizes[start - 1] if start else 0)
                end = max(start + 1, int(np.searchsorted(sizes, limit, "right")))
                some = batch.slice(start, end - start)
                n_words, runs, left = _searched([text or b"" for text in some.column(1).to_pylist()])
                every = np.concatenate(runs)
                fields = [pa.array(every[:, k]) for k in range(3)]
                ends = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
                lists = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(n_words, pa.int64()), lists, pa.array(left, pa.string())],
                    ["doc_id", "n_words", "runs", "collapsed"],
                )
                start = end

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(search, f"doc_id long, n_words long, runs {RUNS}, collapsed string")


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, its longest run, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period)))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    rows = without_periodic_runs(docs).withColumn("_longest", longest)
    length, start, period = (F.col("_longest").getField(name) for name in ("length", "col2", "col3"))
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-start).alias("start"),
        length.alias("length"),
        (-period).alias("period"),
        F.floor(1000 * length / -period).alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
