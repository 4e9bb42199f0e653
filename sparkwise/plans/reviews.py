"""Jobs over the wide reviews (table ``product_reviews``, loaded from a header CSV).

``review_table_ingest`` maintains a review table keyed by ``review_id``; the
other jobs profile and rank the reviews.  Which jobs see redelivered copies and
which count each review once is stated per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwise.operators import reviews as V
from sparkwise.plans.common import output_path
from sparkwise.sources.tables import REVIEW_SCHEMA, read_review_csv, read_table

REVIEWS = "product_reviews"
REVIEW_COLUMNS = [f.name for f in REVIEW_SCHEMA.fields]
PREVIEW_N = 20
TOP_T = 10
FIVE_STARS = "5.0"


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REVIEWS)


def describe_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of ``score`` (copies included)."""
    return V.describe_column(_reviews(spark, data_dir), "score")


def five_star_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose score equals the literal '5.0' compared as a number (copies included)."""
    return V.filter_equals(_reviews(spark, data_dir), "score", FIVE_STARS).select(*REVIEW_COLUMNS)


def preview_reviews(spark: SparkSession, data_dir: str, n: int = PREVIEW_N) -> DataFrame:
    """The first ``n`` rows in ``review_id`` order, numbered."""
    return V.preview(_reviews(spark, data_dir).select(*REVIEW_COLUMNS), n, ["review_id"])


def review_profile(reviews: DataFrame) -> DataFrame:
    """Rows, score statistics and five-star rows of a wide review table, in one pass."""
    score = F.col("score")
    return reviews.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(score).alias("n_score"),
        F.avg(score).alias("mean_score"),
        F.stddev_samp(score).alias("stddev_score"),
        F.min(score).cast("int").alias("min_score"),
        F.max(score).cast("int").alias("max_score"),
        F.count(F.when(score.cast("double") == F.lit(float(FIVE_STARS)), F.lit(1))).alias("n_five_star"),
    )


def review_csv_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notebook table job over the loaded wide reviews (copies included)."""
    return review_profile(_reviews(spark, data_dir))


def review_csv_profile_from_file(spark: SparkSession, csv_path: str, null_value: str = "") -> DataFrame:
    """The notebook table job reading the header CSV with quotes and escaped quotes."""
    return review_profile(read_review_csv(spark, csv_path, null_value))


def review_table_ingest_from_file(
    spark: SparkSession, csv_path: str, table_path: str, null_value: str = ""
) -> DataFrame:
    """Read the wide review CSV (header, quotes, escaped quotes) and upsert it into the table."""
    return merge_reviews(spark, read_review_csv(spark, csv_path, null_value), table_path)


def product_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: distinct reviews, scored reviews, mean score and helpfulness votes."""
    return V.product_score_summary(_reviews(spark, data_dir))


def review_top_products(spark: SparkSession, data_dir: str, t: int = TOP_T) -> DataFrame:
    """Top ``t`` products by maximum user-normalised score."""
    return V.top_products_by_score(_reviews(spark, data_dir), t)


def cross_posted_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of one user's distinct reviews with the same body on different products."""
    return V.cross_posted_reviews(_reviews(spark, data_dir))


def late_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviews stored more than two days after their review date."""
    return V.late_reviews(_reviews(spark, data_dir))


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reviewers per product."""
    return V.approx_distinct_per_key(_reviews(spark, data_dir), "product_id", "user_id").withColumnRenamed(
        "n_estimate", "n_users_estimate"
    )


def merge_reviews(spark: SparkSession, incoming: DataFrame, table_path: str) -> DataFrame:
    """Upsert wide review rows into the table at ``table_path`` by ``review_id``.

    Rows sharing a review id are copies, so an existing review is never
    altered: the merge appends only reviews whose id the table lacks (one row
    per id), and merging the same rows again appends nothing.  Returns the
    table as read after the merge.
    """
    fresh = V.distinct_reviews(incoming.select(*REVIEW_COLUMNS)).select(*REVIEW_COLUMNS)
    try:
        existing_ids = spark.read.schema(REVIEW_SCHEMA).parquet(table_path).select("review_id")
        has_table = True
    except Exception as exc:  # a missing table is the first merge
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        has_table = False
    if has_table:
        fresh = fresh.join(existing_ids, "review_id", "left_anti")
    fresh.write.mode("append").parquet(table_path)
    return spark.read.schema(REVIEW_SCHEMA).parquet(table_path)


def review_table_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the wide review rows into the review table keyed by ``review_id``."""
    return merge_reviews(spark, _reviews(spark, data_dir), output_path(spark, data_dir, "review_table"))


# DuckDB statements that state the same results over views named after the tables.

DESCRIBE_SCORES_SQL = """
SELECT 'score' AS col_name, count(score) AS n, avg(score) AS mean, stddev_samp(score) AS stddev,
       CAST(min(score) AS DOUBLE) AS min, CAST(max(score) AS DOUBLE) AS max
FROM product_reviews
"""
FIVE_STAR_REVIEWS_SQL = "SELECT * FROM product_reviews WHERE score = 5"
PREVIEW_REVIEWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY review_id) AS INTEGER) AS rn, *
FROM product_reviews ORDER BY review_id LIMIT 20
"""
REVIEW_CSV_PROFILE_SQL = """
SELECT count(*) AS n_rows, count(score) AS n_score, avg(score) AS mean_score,
       stddev_samp(score) AS stddev_score, min(score) AS min_score, max(score) AS max_score,
       count(*) FILTER (WHERE score = 5) AS n_five_star
FROM product_reviews
"""
_DISTINCT_SQL = "WITH d AS (SELECT DISTINCT * FROM product_reviews)\n"
PRODUCT_SCORE_SUMMARY_SQL = _DISTINCT_SQL + """
SELECT product_id, count(*) AS n_reviews, count(score) AS n_scored, avg(score) AS mean_score,
       CAST(sum(helpful_yes) AS BIGINT) AS helpful_yes, CAST(sum(helpful_total) AS BIGINT) AS helpful_total
FROM d GROUP BY product_id
"""
REVIEW_TOP_PRODUCTS_SQL = _DISTINCT_SQL + """
, n AS (SELECT product_id, score - avg(score) OVER (PARTITION BY user_id) AS norm FROM d WHERE score IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY m DESC, product_id) AS INTEGER) AS rank, product_id, m AS max_norm_rating
FROM (SELECT product_id, max(norm) AS m FROM n GROUP BY product_id) ORDER BY m DESC, product_id LIMIT 10
"""
CROSS_POSTED_REVIEWS_SQL = _DISTINCT_SQL + """
SELECT min(review_id) AS first_review_id, user_id, count(*) AS n_reviews, count(DISTINCT product_id) AS n_products
FROM d WHERE body IS NOT NULL AND body <> ''
GROUP BY user_id, body HAVING count(DISTINCT product_id) >= 2
"""
LATE_REVIEWS_SQL = _DISTINCT_SQL + """
SELECT review_id, product_id, review_time, ingested_at,
       CAST(floor(epoch(ingested_at)) AS BIGINT) - review_time AS delay_seconds
FROM d WHERE review_time <> 0 AND CAST(floor(epoch(ingested_at)) AS BIGINT) - review_time > 172800
"""
REVIEW_TABLE_INGEST_SQL = "SELECT DISTINCT * FROM product_reviews"
