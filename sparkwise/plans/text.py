"""Text jobs over the plain-text corpus (table ``corpus_lines``) and review bodies.

Every corpus line is a document keyed by ``file_name, line_no``.  Two tokenizers
are used, as each query specifies: the *space* tokenizer (split at every
U+0020, empty tokens kept, case-sensitive) for the word-count family, and the
*white-space* tokenizer (Unicode lower case, split at white-space runs, no
empty tokens) for the token-stream family.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwise.operators import sketches as K
from sparkwise.operators import text as X
from sparkwise.operators.reviews import distinct_reviews
from sparkwise.sources.tables import read_table

CORPUS = "corpus_lines"
KEYS = ["file_name", "line_no"]
CORPUS_ORDER = ["file_name", "line_no", "pos"]
# Stop list of the stop-word removal query: common English function words.
STOP_WORDS = ["the", "and", "a", "of", "to"]


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CORPUS)


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.explode_tokens(_corpus(spark, data_dir), KEYS)


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every corpus line as its list of lower-cased white-space tokens."""
    return X.tokenize_documents(_corpus(spark, data_dir), KEYS)


def explode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence with its position in the line."""
    return _tokens(spark, data_dir)


def leading_stopwords(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` token occurrences of the corpus in corpus order."""
    return X.leading_tokens(_tokens(spark, data_dir), n, CORPUS_ORDER)


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token stream without the fixed stop list."""
    return X.remove_words(_tokens(spark, data_dir), STOP_WORDS)


def leading_stopword_removal(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Use the corpus's first ``n`` tokens as stop words and drop all their occurrences.

    The stop words are printed.
    """
    tokens = _tokens(spark, data_dir)
    stop = [r.word for r in X.leading_tokens(tokens, n, CORPUS_ORDER).collect()]
    print("Stop words:", *stop)
    return X.remove_words(tokens, stop)


def doc_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term frequency of every space token within every corpus line."""
    return X.doc_word_counts(_corpus(spark, data_dir), KEYS)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus-wide frequency of every space token."""
    return X.word_count(_corpus(spark, data_dir))


def word_count_salted(spark: SparkSession, data_dir: str, buckets: int = 8) -> DataFrame:
    """Corpus word counts in two rounds over ``buckets`` hash buckets (same result as ``word_count``)."""
    return X.word_count_salted(_corpus(spark, data_dir), buckets)


def word_count_by_partition(spark: SparkSession, data_dir: str, partitions: int = 8) -> DataFrame:
    """Corpus word counts from per-partition subtotals over ``partitions`` partitions.

    The lines are spread over ``partitions`` partitions; Spark's partial
    aggregation then counts each partition's words before the shuffle, and the
    final aggregation adds the subtotals.
    """
    return X.word_count(_corpus(spark, data_dir).repartition(partitions))


def distinct_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct space tokens."""
    return X.distinct_word_count(_corpus(spark, data_dir))


def avg_word_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean code-point length of the distinct space tokens, and its floor."""
    return X.avg_word_length(_corpus(spark, data_dir))


def run_word_count_report(spark: SparkSession, corpus_path: str, partitions: int | None = None) -> DataFrame:
    """The word-count job: vocabulary size and mean distinct-word length of a corpus table.

    ``partitions`` spreads the lines before tokenising, for inputs that arrive
    in too few splits (a handful of large files).
    """
    docs = spark.read.parquet(corpus_path).select("text")
    if partitions:
        docs = docs.repartition(partitions)
    return X.vocabulary_report(docs)


def word_count_report(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """The word-count job over ``<data_dir>/corpus_lines.parquet``."""
    return run_word_count_report(spark, f"{data_dir.rstrip('/')}/{CORPUS}.parquet", partitions)


def corpus_line_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corpus file: lines, blank lines, tokens, distinct lines and longest line."""
    return X.line_profile(_corpus(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent lower-cased words."""
    return X.top_words(_corpus(spark, data_dir), n)


def word_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lower-cased word: lines containing it and total occurrences."""
    return X.word_document_frequency(_corpus(spark, data_dir), KEYS)


def document_keywords(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Per corpus line, the words that are frequent in it and rare in the corpus."""
    return X.document_keywords(_corpus(spark, data_dir), KEYS, n)


def approx_distinct_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the lower-cased vocabulary size."""
    return X.approx_distinct_words(_corpus(spark, data_dir))


def approx_top_words(
    spark: SparkSession, data_dir: str, min_share: float = 0.002, max_error_share: float = 0.00025
) -> DataFrame:
    """Heavy-hitter words (at least ``min_share`` of all tokens) with estimated counts."""
    words = X.words(_corpus(spark, data_dir), mode="whitespace", lower=True)
    return K.heavy_hitters(words, min_share, max_error_share)


def review_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies over the bodies of the distinct wide reviews."""
    reviews = read_table(spark, data_dir, "product_reviews")
    bodies = distinct_reviews(reviews, ["review_id", "body"]).where(F.col("body").isNotNull())
    return X.word_count(bodies, "body", mode="whitespace", lower=True)


# DuckDB statements that state the same results over views named after the tables.
# Python-side white-space splitting has no DuckDB twin, so the token-stream family
# is stated with a regex over the same character class.

_WS_TOKENS_SQL = r"""
WITH docs AS (
  SELECT file_name, line_no, text,
         list_filter(regexp_split_to_array(lower(text), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+'), lambda w: w <> '') AS tokens
  FROM corpus_lines
), occ AS (
  SELECT file_name, line_no, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS pos,
         unnest(tokens) AS word
  FROM docs
)
"""

_SPACE_TOKENS_SQL = """
WITH occ AS (SELECT file_name, line_no, unnest(string_split(text, ' ')) AS word FROM corpus_lines)
"""

TOKENIZE_DOCUMENTS_SQL = _WS_TOKENS_SQL + "SELECT file_name, line_no, tokens FROM docs"
EXPLODE_TOKENS_SQL = _WS_TOKENS_SQL + "SELECT file_name, line_no, pos, word FROM occ"
LEADING_STOPWORDS_SQL = (
    _WS_TOKENS_SQL + "SELECT file_name, line_no, pos, word FROM occ ORDER BY file_name, line_no, pos LIMIT 5"
)
REMOVE_STOPWORDS_SQL = (
    _WS_TOKENS_SQL
    + "SELECT file_name, line_no, pos, word FROM occ WHERE word NOT IN ('the', 'and', 'a', 'of', 'to')"
)
LEADING_STOPWORD_REMOVAL_SQL = _WS_TOKENS_SQL + """
SELECT file_name, line_no, pos, word FROM occ
WHERE word NOT IN (SELECT word FROM occ ORDER BY file_name, line_no, pos LIMIT 5)
"""
DOC_WORD_COUNTS_SQL = (
    _SPACE_TOKENS_SQL + "SELECT file_name, line_no, word, count(*) AS n FROM occ GROUP BY ALL"
)
WORD_COUNT_SQL = _SPACE_TOKENS_SQL + "SELECT word, count(*) AS n FROM occ GROUP BY word"
WORD_COUNT_SALTED_SQL = WORD_COUNT_SQL
WORD_COUNT_BY_PARTITION_SQL = WORD_COUNT_SQL
DISTINCT_WORD_COUNT_SQL = _SPACE_TOKENS_SQL + "SELECT count(DISTINCT word) AS n_words FROM occ"
AVG_WORD_LENGTH_SQL = _SPACE_TOKENS_SQL + """
SELECT avg(length(word)) AS avg_len, CAST(floor(avg(length(word))) AS BIGINT) AS avg_len_floor
FROM (SELECT DISTINCT word FROM occ)
"""
WORD_COUNT_REPORT_SQL = _SPACE_TOKENS_SQL + """
SELECT (SELECT count(*) FROM corpus_lines) AS n_lines, (SELECT count(*) FROM occ) AS n_tokens,
       count(*) AS n_distinct_words, avg(length(word)) AS avg_word_length,
       CAST(floor(avg(length(word))) AS BIGINT) AS avg_word_length_floor
FROM (SELECT DISTINCT word FROM occ)
"""
TOP_WORDS_SQL = _WS_TOKENS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n AS n_occurrences
FROM (SELECT word, count(*) AS n FROM occ GROUP BY word) ORDER BY n DESC, word LIMIT 20
"""
WORD_DOCUMENT_FREQUENCY_SQL = _WS_TOKENS_SQL + """
SELECT word, count(DISTINCT (file_name, line_no)) AS n_docs, count(*) AS n FROM occ GROUP BY word
"""
DOCUMENT_KEYWORDS_SQL = _WS_TOKENS_SQL + """
, tf AS (SELECT file_name, line_no, word, count(*) AS f FROM occ GROUP BY ALL),
df AS (SELECT word, count(*) AS d FROM tf GROUP BY word),
weighted AS (
  SELECT file_name, line_no, word, f * ln(((SELECT count(*) FROM corpus_lines) + 1) / (d + 1)) AS weight
  FROM tf JOIN df USING (word)
)
SELECT file_name, line_no,
       CAST(row_number() OVER (PARTITION BY file_name, line_no ORDER BY weight DESC, word) AS INTEGER) AS rank,
       word, weight
FROM weighted QUALIFY rank <= 5
"""
CORPUS_LINE_PROFILE_SQL = _WS_TOKENS_SQL + r"""
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (WHERE regexp_full_match(text, '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')) AS n_blank,
       CAST(sum(len(tokens)) AS BIGINT) AS n_tokens, count(DISTINCT text) AS n_distinct_lines,
       CAST(max(length(text)) AS INTEGER) AS max_chars
FROM docs GROUP BY file_name
"""

REVIEW_WORD_COUNT_SQL = r"""
WITH d AS (SELECT DISTINCT review_id, body FROM product_reviews WHERE body IS NOT NULL),
occ AS (
  SELECT unnest(list_filter(regexp_split_to_array(lower(body), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+'), lambda w: w <> '')) AS word
  FROM d
)
SELECT word, count(*) AS n FROM occ GROUP BY word
"""
