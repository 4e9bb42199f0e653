"""URL verdicts from rules and from an exact Bloom filter cascade of blocked hosts.

A rule names a host and the start of a path; it fits the host and its subdomains,
and the longest fitting rule decides.  Where no rule fits, the host's membership in a
block list does.

The list is compiled against all hosts of the corpus.  The first Bloom filter holds
the listed hosts; the second the other hosts that pass the first by mistake; the
third the listed hosts that pass the second; and so on until no mistake is left.  A
host is listed if the first filter that turns it away has an even level.  For every
host of the corpus the answer is exact, and looking it up takes no join.

The filters take about two bytes for each listed host and are sent to all workers.
So a cascade holds at most ``MAX_LISTED`` hosts; the hosts of a longer list are dealt
out by hash over several cascades, and each page is judged by the one of its host.

Defined results: a null url, or one without "://", has an empty host and path, fits
no rule, and is allowed.  Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from sparkwise.llm.storage import stored
from sparkwise.sources.tables import read_table

MAX_LISTED = 20_000_000
BITS_PER_KEY = 10
PROBES = 6
# Filters are put together from blocks of so many bits.
BLOCK_BITS = 1 << 19
# The first filter lets fewer than one in so many other hosts pass.
FALSE_SHARE = 50

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
# A host is listed when one of its names, cut at hyphens, is one of these.
BLOCKED_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "track", "viagra")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path without query and fragment."""
    address = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    return F.translate(address, UPPER, LOWER), path


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits; null if none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name = F.when(fits, F.lit(rule.host + rule.path)).otherwise(name)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return name, verdict


def _positions(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
    """Bits of each key in the filter of a level: one column for each probe."""
    with np.errstate(over="ignore"):
        a = first.astype(np.uint64) * np.uint64(2 * level + 1) + np.uint64(level)
        b = second.astype(np.uint64) | np.uint64(1)
        probes = np.arange(1, PROBES + 1, dtype=np.uint64)
        mixed = a[:, None] + probes * b[:, None]
        mixed ^= mixed >> np.uint64(29)
        return (mixed * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(20)) % np.uint64(size)


class Cascade:
    """Bloom filters of alternating levels as arrays of bytes."""

    def __init__(self, levels: tuple[np.ndarray, ...] = ()):
        self.levels = levels

    def first_refusal(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The level (from 1) that turns each key away; one more than there are if none does."""
        refused = np.full(len(first), len(self.levels) + 1)
        left = np.arange(len(first))
        for level, bits in enumerate(self.levels, 1):
            at = _positions(first[left], second[left], level, 8 * len(bits))
            held = (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).all(axis=1)
            refused[left[~held]] = level
            left = left[held]
        return refused

    def holds(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self.first_refusal(first, second) % 2 == 0


def _hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("h1"), F.xxhash64(key, F.lit(1)).alias("h2")]


def _bloom_bits(keys: DataFrame, level: int, count: int) -> np.ndarray:
    """The filter of a level over ``keys`` (h1, h2), put together from the workers' blocks."""
    size = -(-max(count * BITS_PER_KEY, 64) // 8)

    def bits_set(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            at = _positions(frame["h1"].to_numpy(), frame["h2"].to_numpy(), level, 8 * size).ravel().astype(np.int64)
            yield pd.DataFrame({"block": (at // BLOCK_BITS).astype(np.int32), "bit": (at % BLOCK_BITS).astype(np.int32)})

    def packed(frame: pd.DataFrame) -> pd.DataFrame:
        flags = np.zeros(BLOCK_BITS, bool)
        flags[frame["bit"]] = True
        return pd.DataFrame({"block": frame["block"][:1], "bits": [np.packbits(flags, bitorder="little").tobytes()]})

    blocks = keys.mapInPandas(bits_set, "block int, bit int").groupBy("block").applyInPandas(packed, "block int, bits binary")
    bits = np.zeros((-(-8 * size // BLOCK_BITS), BLOCK_BITS // 8), np.uint8)
    for block, found in blocks.collect():
        bits[block] = np.frombuffer(found, np.uint8)
    return bits.reshape(-1)[:size]


def build_cascade(hashed: DataFrame) -> Cascade:
    """Compile ``hashed`` (h1, h2, listed), a stored table of all keys there are, into a cascade."""
    levels: tuple[np.ndarray, ...] = ()
    inside, left = True, hashed
    while True:
        members = left.where(F.col("listed") == inside)
        count = members.count()
        if count == 0:
            return Cascade(levels)
        levels += (_bloom_bits(members.select("h1", "h2"), len(levels) + 1, count),)
        # What the new filter lets through by mistake goes into the next one.
        passes = _refusals(Cascade(levels), F.col("h1"), F.col("h2")) > len(levels)
        left = stored(left.where(passes), "keys")
        inside = not inside


def _refusals(cascade: Cascade, first: Column, second: Column) -> Column:
    shared = SparkSession.active().sparkContext.broadcast(cascade.levels)

    @pandas_udf("int")
    def refusal(h1: pd.Series, h2: pd.Series) -> pd.Series:
        return pd.Series(Cascade(shared.value).first_refusal(h1.to_numpy(), h2.to_numpy()))

    return refusal(first, second)


def judged(
    pages: DataFrame, listed: Column, rules: tuple[Rule, ...] = RULES, max_listed: int = MAX_LISTED
) -> DataFrame:
    """page_id, host, path, rule and verdict of every page.

    ``listed`` says of a ``host`` column whether the block list has it.  One cascade
    holds about ``max_listed`` hosts at most.
    """
    host, path = host_and_path(F.col("url"))
    known = pages.select("page_id", host.alias("host"), path.alias("path"))
    hosts = known.select("host").distinct().select(*_hashes(F.col("host")), F.coalesce(listed, F.lit(False)).alias("listed"))
    hashed = stored(hosts, "keys")
    sizes = hashed.agg(F.count_if("listed").alias("listed"), F.count("*").alias("all")).first()
    parts = max(1, -(-max(sizes["listed"], sizes["all"] // FALSE_SHARE) // max_listed))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    found = []
    for part in range(parts):
        keys, rows = hashed, known
        if parts > 1:
            keys = hashed.where(F.pmod("h1", F.lit(parts)) == part)
            rows = known.where(F.pmod(F.xxhash64("host"), F.lit(parts)) == part)
        level = _refusals(build_cascade(keys), *_hashes(F.col("host")))
        blocked = F.when(level % 2 == 0, "block").otherwise("allow")
        found.append(rows.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, blocked).alias("verdict")))
    return reduce(DataFrame.unionByName, found)


def names_blocked_word(host: Column) -> Column:
    """Whether one of the host's names has a blocked word."""
    return reduce(lambda a, b: a | b, (F.array_contains(F.split(host, "[.-]"), w) for w in BLOCKED_WORDS))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the url of every page."""
    return judged(read_table(spark, data_dir, "pages"), names_blocked_word(F.col("host")))
