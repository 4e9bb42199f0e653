"""Text analytics over a table of documents (one text per row).

Documents are identified by key columns (``file_name, line_no`` for corpus
lines).  Tokenisation runs as JVM column expressions (``functions.tokens``);
counting is a grouped aggregate with map-side partial aggregation, so a hot
word costs one partial count per task rather than one shuffled row per
occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkwise.functions.random import hash_bucket
from sparkwise.functions.tokens import is_blank, tokenize, whitespace_tokens
from sparkwise.operators.joins import skew_split_join
from sparkwise.operators.ratings import rank_top

DOCUMENTS_PER_TASK = 20_000


def tokenize_documents(
    docs: DataFrame, keys: Sequence[str], text_col: str = "text", mode: str = "whitespace",
    lower: bool = True,
) -> DataFrame:
    """One row per document: its keys and ``tokens``."""
    return docs.select(*keys, tokenize(F.col(text_col), mode, lower).alias("tokens"))


def explode_tokens(
    docs: DataFrame, keys: Sequence[str], text_col: str = "text", mode: str = "whitespace",
    lower: bool = True,
) -> DataFrame:
    """One row per token occurrence: keys, ``pos`` (from 0) and ``word``."""
    return docs.select(
        *keys,
        F.posexplode(tokenize(F.col(text_col), mode, lower)).alias("pos", "word"),
    ).withColumn("pos", F.col("pos").cast("int"))


def words(docs: DataFrame, text_col: str = "text", mode: str = "space", lower: bool = False) -> DataFrame:
    """The bare token stream (one ``word`` per occurrence), for corpus-wide counts."""
    return docs.select(F.explode(tokenize(F.col(text_col), mode, lower)).alias("word"))


def leading_tokens(tokens: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """The first ``n`` token occurrences in corpus order (a top-n, not a sort)."""
    return tokens.orderBy(*order).limit(n)


def remove_words(tokens: DataFrame, stop_words: DataFrame | Sequence[str]) -> DataFrame:
    """Drop every token whose ``word`` equals a stop word exactly.

    A literal list becomes an ``isin`` filter; a stop-word table (at most a few
    rows, such as the output of ``leading_tokens``) is broadcast into an anti
    join.
    """
    if isinstance(stop_words, DataFrame):
        stop = stop_words.select("word").distinct()
        return tokens.join(F.broadcast(stop), "word", "left_anti").select(*tokens.columns)
    return tokens.where(~F.col("word").isin(list(stop_words)))


def doc_word_counts(
    docs: DataFrame, keys: Sequence[str], text_col: str = "text", mode: str = "space",
    lower: bool = False,
) -> DataFrame:
    """Term frequency: one row per (document, word) with ``n`` occurrences."""
    exploded = docs.select(*keys, F.explode(tokenize(F.col(text_col), mode, lower)).alias("word"))
    return exploded.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))


def word_count(docs: DataFrame, text_col: str = "text", mode: str = "space", lower: bool = False) -> DataFrame:
    """Corpus frequency of every token: ``word, n``."""
    return words(docs, text_col, mode, lower).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_salted(
    docs: DataFrame, buckets: int, text_col: str = "text", mode: str = "space", lower: bool = False
) -> DataFrame:
    """The same counts in two rounds: by (bucket, word), then by word.

    The bucket is a hash of the document text and the word's position in it,
    so one word's occurrences spread over ``buckets`` groups in the first
    round, and a recomputed task assigns the same buckets.  Spark's partial
    aggregation already absorbs hot words, so ``word_count`` is the cheaper
    plan; this variant exists for sinks that need bounded group sizes.
    """
    exploded = docs.select(
        F.xxhash64(F.col(text_col)).alias("_doc"),
        F.posexplode(tokenize(F.col(text_col), mode, lower)).alias("_pos", "word"),
    )
    salted = exploded.withColumn("_salt", hash_bucket(buckets, F.col("_doc"), F.col("_pos")))
    first = salted.groupBy("_salt", "word").agg(F.count(F.lit(1)).alias("_n"))
    return first.groupBy("word").agg(F.sum("_n").alias("n"))


def distinct_word_count(docs: DataFrame, text_col: str = "text", mode: str = "space", lower: bool = False) -> DataFrame:
    """Exact vocabulary size: one row ``n_words`` (0 for an empty corpus)."""
    return words(docs, text_col, mode, lower).agg(F.count_distinct("word").alias("n_words"))


def avg_word_length(docs: DataFrame, text_col: str = "text", mode: str = "space", lower: bool = False) -> DataFrame:
    """Mean length in code points of the distinct words, and its floor."""
    vocab = words(docs, text_col, mode, lower).distinct()
    return vocab.agg(F.avg(F.length("word")).alias("avg_len")).select(
        "avg_len", F.floor("avg_len").cast("bigint").alias("avg_len_floor")
    )


def vocabulary_report(docs: DataFrame, text_col: str = "text", mode: str = "space", lower: bool = False) -> DataFrame:
    """Lines, token occurrences, vocabulary size and mean distinct-word length.

    Two aggregates - one over documents (lines, tokens), one over the per-word
    counts (vocabulary, mean length) - are combined with a union and a final
    one-row aggregate.  Only the word counts shuffle (after map-side partial
    aggregation); the document aggregate is a narrow scan, and no join is needed.
    """
    tokens = tokenize(F.col(text_col), mode, lower)
    per_doc = docs.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum(F.size(tokens)), F.lit(0)).cast("bigint").alias("n_tokens"),
        F.lit(None).cast("bigint").alias("n_distinct_words"),
        F.lit(None).cast("double").alias("avg_word_length"),
    )
    per_word = word_count(docs, text_col, mode, lower).agg(
        F.lit(None).cast("bigint").alias("n_lines"),
        F.lit(None).cast("bigint").alias("n_tokens"),
        F.count(F.lit(1)).alias("n_distinct_words"),
        F.avg(F.length("word")).alias("avg_word_length"),
    )
    combined = per_doc.unionByName(per_word).agg(
        F.max("n_lines").alias("n_lines"),
        F.max("n_tokens").alias("n_tokens"),
        F.max("n_distinct_words").alias("n_distinct_words"),
        F.max("avg_word_length").alias("avg_word_length"),
    )
    return combined.select(
        "n_lines",
        "n_tokens",
        "n_distinct_words",
        "avg_word_length",
        F.floor("avg_word_length").cast("bigint").alias("avg_word_length_floor"),
    )


def top_words(docs: DataFrame, n: int = 20, text_col: str = "text") -> DataFrame:
    """The ``n`` most frequent lower-cased white-space tokens, ties by word."""
    counts = words(docs, text_col, "whitespace", True).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_occurrences")
    )
    ranked = rank_top(counts, n, [F.desc("n_occurrences"), F.asc("word")])
    return ranked.select("rank", "word", "n_occurrences")


def word_document_frequency(docs: DataFrame, keys: Sequence[str], text_col: str = "text") -> DataFrame:
    """Per lower-cased word: documents containing it and total occurrences."""
    per_doc = doc_word_counts(docs, keys, text_col, "whitespace", True)
    return per_doc.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum("n").cast("bigint").alias("n")
    )


def document_keywords(docs: DataFrame, keys: Sequence[str], n: int = 5, text_col: str = "text") -> DataFrame:
    """Per document, its ``n`` words of largest tf-idf weight, ties by word.

    The weight is ``f * ln((N + 1) / (d + 1))`` for a word that occurs ``f``
    times in the document and in ``d`` of all ``N`` documents.  The number of tasks grows
    with the documents, so that none has more words to sort in a larger corpus.
    """
    total = docs.count()
    parts = max(docs.sparkSession.sparkContext.defaultParallelism, total // DOCUMENTS_PER_TASK + 1)
    per_doc = doc_word_counts(docs.repartition(parts, *keys), keys, text_col, "whitespace", True)
    spread = per_doc.groupBy("word").agg(F.count(F.lit(1)).alias("_docs"))
    weight = F.col("n") * F.ln((F.lit(total) + 1) / (F.col("_docs") + 1))
    weighted = skew_split_join(per_doc, spread, "word", "_docs", partitions=parts).withColumn("weight", weight)
    order = Window.partitionBy(*keys).orderBy(F.desc("weight"), "word")
    weighted = weighted.select(*keys, "word", "weight").repartition(parts, *keys)
    ranked = weighted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select(*keys, "rank", "word", "weight")


def line_profile(docs: DataFrame, group_col: str = "file_name", text_col: str = "text") -> DataFrame:
    """Per group: lines, blank lines, white-space tokens, distinct lines, longest line."""
    text = F.col(text_col)
    return docs.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(is_blank(text), F.lit(1))).alias("n_blank"),
        F.coalesce(F.sum(F.size(whitespace_tokens(text, lower=False))), F.lit(0))
        .cast("bigint")
        .alias("n_tokens"),
        F.count_distinct(text).alias("n_distinct_lines"),
        F.max(F.length(text)).cast("int").alias("max_chars"),
    )


def approx_distinct_words(
    docs: DataFrame, text_col: str = "text", rsd: float = 0.004
) -> DataFrame:
    """HyperLogLog++ estimate of the lower-cased vocabulary size (one pass, fixed memory)."""
    return words(docs, text_col, "whitespace", True).agg(
        F.approx_count_distinct("word", rsd).cast("bigint").alias("n_words_estimate")
    )
