"""Pack documents into batches of similar length.

Documents longer than ``max_length`` words are cut into sequences of at most that
length.  A global histogram of the lengths (at most ``max_length`` rows) decides
the bucket boundaries: dynamic programming finds those that pad the least when
every sequence is filled up to its bucket's length.  Inside a bucket, sequences
form batches that hold at most ``batch_words`` words, padding included.

A large bucket is dealt out over shards that fill their batches on their own, so
no task holds a whole bucket; each shard leaves at most one batch unfilled.

Defined results: null, empty and blank texts make one sequence of no words, which
belongs to no batch (null bucket, shard, batch and place).  Repeated rows are
packed like any others.  Extra columns stay, unless they have the name of a new
one, which replaces them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwise.llm.storage import stored
from sparkwise.llm.words import ASCII_SPACE, WORD_WITH_SPACE, evaluated_here, word_count
from sparkwise.sources.tables import read_table

MAX_LENGTH = 2048
BUCKETS = 12
BATCH_WORDS = 16_384
SHARD_ROWS = 20_000


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets that need the least padding.

    ``lengths`` ascend.  ``cost[i]`` is the least padding of the first i lengths
    with the buckets placed so far; a further bucket that holds lengths j to i - 1
    fills all of them up to the last.
    """
    n = len(lengths)
    if n == 0:
        return []
    rows = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    words = np.concatenate([[0], np.cumsum(counts * lengths)]).astype(np.float64)
    cost = np.full(n + 1, np.inf)
    cost[0] = 0
    came_from = []
    for _ in range(min(buckets, n)):
        new, origin = cost.copy(), np.full(n + 1, -1)
        for i in range(1, n + 1):
            padded = cost[:i] + lengths[i - 1] * (rows[i] - rows[:i]) - (words[i] - words[:i])
            j = int(np.argmin(padded))
            if padded[j] < new[i]:
                new[i], origin[i] = padded[j], j
        came_from.append(origin)
        cost = new
    found, i = [], n
    for origin in reversed(came_from):
        if i and origin[i] >= 0:
            found.append(int(lengths[i - 1]))
            i = origin[i]
    return found[::-1]


def sequence_lengths(docs: DataFrame, max_length: int = MAX_LENGTH) -> DataFrame:
    """doc_id, part, first_word and n_words of every sequence of at most ``max_length`` words."""
    sized = docs.select("doc_id", word_count(F.col("text")).alias("size"))
    last_part = F.greatest(F.ceil(F.col("size") / max_length) - 1, F.lit(0)).cast("int")
    cut = sized.withColumn("part", F.explode(F.sequence(F.lit(0), last_part)))
    first = F.col("part").cast("long") * max_length
    return cut.select(
        "doc_id", "part", first.alias("first_word"), F.least(F.col("size") - first, F.lit(max_length)).alias("n_words")
    )


def sequence_texts(docs: DataFrame, max_length: int = MAX_LENGTH) -> DataFrame:
    """``docs`` cut into sequences: text holds the part's own words; part and n_words are new."""
    size = word_count(F.col("text"))
    words = F.when(
        evaluated_here(size > max_length), F.split(F.ltrim("text", F.lit(ASCII_SPACE)), WORD_WITH_SPACE)
    )
    split = docs.withColumn("_words", words)
    starts = F.sequence(F.lit(1), F.size("_words"), F.lit(max_length))
    parts = F.when(F.col("_words").isNull(), F.array("text")).otherwise(
        F.transform(starts, lambda i: F.array_join(F.slice("_words", i, max_length), ""))
    )
    others = [c for c in docs.columns if c not in ("text", "part", "n_words")]
    cut = split.select(*others, F.posexplode(parts).alias("part", "text"))
    return cut.withColumn("n_words", word_count(F.col("text")))


def packed(
    cut: DataFrame,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    batch_words: int = BATCH_WORDS,
) -> DataFrame:
    """Add bucket_length, shard, batch and place in the batch to sequences (doc_id, part, n_words)."""
    if batch_words < max_length:
        raise ValueError("a batch must have room for the longest sequence")
    histogram = cut.groupBy("n_words").count().orderBy("n_words").toPandas()
    lengths, counts = histogram["n_words"].to_numpy(), histogram["count"].to_numpy()
    filled = lengths > 0
    bucket, shards = F.lit(0), F.lit(1)
    low = -1
    for bound in [0, *best_boundaries(lengths[filled], counts[filled], buckets)]:
        rows = int(counts[(lengths > low) & (lengths <= bound)].sum())
        inside = (F.col("n_words") > low) & (F.col("n_words") <= bound)
        bucket = F.when(inside, F.lit(bound)).otherwise(bucket)
        shards = F.when(inside, F.lit(max(1, -(-rows // SHARD_ROWS)))).otherwise(shards)
        low = bound
    placed = cut.withColumns(
        {"bucket_length": bucket, "shard": F.pmod(F.xxhash64("doc_id", "part"), shards).cast("int")}
    )
    in_shard = Window.partitionBy("bucket_length", "shard").orderBy("doc_id", "part")
    number = F.row_number().over(in_shard) - 1
    room = F.floor(F.lit(batch_words) / F.greatest("bucket_length", F.lit(1)))
    numbered = placed.withColumn("_number", number)
    in_batch = F.col("bucket_length") > 0
    return numbered.withColumns(
        {
            "batch": F.when(in_batch, F.floor(F.col("_number") / room)),
            "place": F.when(in_batch, (F.col("_number") % room).cast("int")),
            "shard": F.when(in_batch, F.col("shard")),
            "bucket_length": F.when(in_batch, F.col("bucket_length")),
        }
    ).drop("_number")


def length_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sequence of the corpus with its bucket, batch and place."""
    docs = read_table(spark, data_dir, "documents")
    return packed(stored(sequence_lengths(docs), "sequence_lengths"))
