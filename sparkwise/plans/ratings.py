"""Rating jobs over the narrow review feed (table ``rating_lines``).

Each public function takes ``(spark, data_dir)`` plus keyword parameters,
reads the feed from ``<data_dir>/rating_lines.parquet`` and returns the result
as a DataFrame.  Jobs that are specified to write tables write them under the
session's shared folder (see ``sparkwise.session``) and return the written rows.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwise.operators import ratings as R
from sparkwise.operators.reviews import distinct_reviews
from sparkwise.plans.common import output_path, report, write_table
from sparkwise.sources import ratings as S
from sparkwise.sources.tables import read_table

FEED = "rating_lines"
QUANTILE_PROBABILITIES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED)


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.parse_rating_lines(_lines(spark, data_dir))


def parse_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed reviews, one per valid feed line."""
    return _reviews(spark, data_dir)


def rating_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that fail the review schema, with the first failing check."""
    return S.rating_line_rejects(_lines(spark, data_dir))


def rating_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines per export file and reason, beside all lines of the file."""
    counts = S.classify_rating_lines(_lines(spark, data_dir)).groupBy("file_name", "reason").agg(
        F.count(F.lit(1)).alias("n_rejected")
    )
    n_lines = F.sum("n_rejected").over(Window.partitionBy("file_name"))
    return counts.withColumn("n_lines", n_lines).where(F.col("reason").isNotNull())


def product_source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's ratings in the feed beside its scores in the wide reviews."""
    feed = _reviews(spark, data_dir).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_feed"), F.avg("rating").alias("mean_rating")
    )
    reviews = distinct_reviews(read_table(spark, data_dir, "product_reviews"), ["review_id", "product_id", "score"])
    wide = reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_wide"), F.avg("score").alias("mean_score")
    )
    return feed.join(wide, "product_id", "full").select(
        "product_id",
        F.coalesce("n_feed", F.lit(0)).cast("bigint").alias("n_feed"),
        "mean_rating",
        F.coalesce("n_wide", F.lit(0)).cast("bigint").alias("n_wide"),
        "mean_score",
    )


def ingest_rating_feed(
    spark: SparkSession, lines: DataFrame, table_path: str, rejects_path: str
) -> DataFrame:
    """Load feed lines into the typed review table and quarantine malformed lines.

    Both tables are replaced, so re-running on the same input leaves the same
    rows.  The lines are classified once and persisted, so the feed is read
    once for both outputs.
    """
    classified = S.classify_rating_lines(lines).persist()
    try:
        write_table(
            classified.where(F.col("reason").isNull()).select(*S.REVIEW_COLUMNS), table_path
        )
        write_table(
            classified.where(F.col("reason").isNotNull()).select(*S.REJECT_COLUMNS), rejects_path
        )
    finally:
        classified.unpersist()
    return spark.read.parquet(table_path)


def rating_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed review table and its quarantine; return the review table."""
    return ingest_rating_feed(
        spark,
        _lines(spark, data_dir),
        output_path(spark, data_dir, "reviews"),
        output_path(spark, data_dir, "review_rejects"),
    )


def dataset_size(spark: SparkSession, data_dir: str, partitions: int = 8) -> DataFrame:
    """Spread every feed line (malformed ones too) over ``partitions`` partitions."""
    return R.dataset_size(_lines(spark, data_dir).select("line"), partitions)


def user_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's review count and mean rating."""
    return R.user_mean_rating(_reviews(spark, data_dir))


def normalize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every review with its user-normalised rating as a table and return it."""
    normalized = R.normalize_ratings(_reviews(spark, data_dir)).select(
        "file_name", "line_no", "product_id", "user_id", "rating", "norm_rating"
    )
    path = output_path(spark, data_dir, "normalized_ratings")
    write_table(normalized, path)
    return spark.read.parquet(path)


def user_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and product, the sorted list of normalised ratings."""
    return R.user_product_ratings(_reviews(spark, data_dir))


def max_normalized_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the largest normalised rating and the review count."""
    return R.max_normalized_rating(_reviews(spark, data_dir)).select(
        "product_id", "n_reviews", "max_norm_rating"
    )


def top_products(spark: SparkSession, data_dir: str, t: int = 10) -> DataFrame:
    """The ``t`` products with the largest maximum normalised rating."""
    return R.top_products(_reviews(spark, data_dir), t)


def spread_ratings(lines: DataFrame, partitions: int) -> DataFrame:
    """Every feed line, parsed and dealt out over ``partitions`` partitions: ``product_id, user_id, rating, reject``.

    Only a malformed line takes its text and place along, in ``reject``, which is null for
    valid lines.  So a partition holds little more than the ids and ratings that are ranked.
    """
    is_valid = F.col("reason").isNull()
    rating = [F.when(is_valid, F.col(name)).alias(name) for name in ("product_id", "user_id", "rating")]
    reject = F.when(~is_valid, F.struct(*S.REJECT_COLUMNS)).alias("reject")
    return S.classify_rating_lines(lines).select(*rating, reject).repartition(partitions)


def run_top_normalized_products(
    spark: SparkSession,
    lines_path: str,
    output_dir: str,
    partitions: int = 8,
    t: int = 10,
) -> tuple[DataFrame, dict]:
    """The rating job end to end.

    Reads the feed lines at ``lines_path`` (a Parquet line table), parses and spreads
    them over ``partitions`` partitions, quarantines malformed lines
    in ``<output_dir>/rejects``, ranks products by maximum normalised rating and
    writes the top ``t`` to ``<output_dir>/top_products``.  Returns the written
    rows and a report with the number of valid lines and partitions.
    """
    started = time.perf_counter()
    lines = spread_ratings(spark.read.parquet(lines_path), partitions).persist()
    try:
        reviews = lines.where(F.col("reject").isNull()).drop("reject")
        write_table(lines.where(F.col("reject").isNotNull()).select("reject.*"), f"{output_dir}/rejects")
        n_valid = reviews.count()
        n_partitions = lines.rdd.getNumPartitions()
        top = R.top_products(reviews, t)
        write_table(top, f"{output_dir}/top_products")
    finally:
        lines.unpersist()
    figures = report(
        "top_normalized_products",
        valid_lines=n_valid,
        partitions=n_partitions,
        seconds=round(time.perf_counter() - started, 3),
    )
    return spark.read.parquet(f"{output_dir}/top_products"), figures


def top_normalized_products(
    spark: SparkSession, data_dir: str, partitions: int = 8, t: int = 10
) -> DataFrame:
    """The rating job end to end over ``<data_dir>/rating_lines.parquet``."""
    result, _ = run_top_normalized_products(
        spark,
        f"{data_dir.rstrip('/')}/{FEED}.parquet",
        output_path(spark, data_dir, "top_normalized_products"),
        partitions,
        t,
    )
    return result


def repeated_user_product_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and product pairs reviewed more than once."""
    return R.repeated_user_product_reviews(_reviews(spark, data_dir))


def top_products_per_month(spark: SparkSession, data_dir: str, t: int = 3) -> DataFrame:
    """Per month, the top ``t`` products by maximum normalised rating."""
    return R.top_products_per_month(_reviews(spark, data_dir), t)


def heavy_reviewers(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` users with the most reviews."""
    return R.heavy_reviewers(_reviews(spark, data_dir), n)


def monthly_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, reviewers, products and mean rating per review month."""
    return R.monthly_rating_counts(_reviews(spark, data_dir))


def normalized_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of the normalised ratings over the whole feed."""
    normalized = R.normalize_ratings(_reviews(spark, data_dir))
    return R.rating_quantiles(normalized, "norm_rating", QUANTILE_PROBABILITIES)


# DuckDB statements that state the same results, one per query, over views named
# after the tables.  They are the independent check used by the test suite.

PARSED_FEED_SQL = r"""
WITH split AS (
  SELECT file_name, line_no, line,
         list_transform(string_split(line, ','), lambda x: trim(x, ' ' || chr(9) || chr(13))) AS fs
  FROM rating_lines
), classified AS (
  SELECT file_name, line_no, line, fs[1] AS product_id, fs[2] AS user_id,
         TRY_CAST(fs[3] AS DOUBLE) AS rating, TRY_CAST(fs[4] AS BIGINT) AS ts,
         CASE
           WHEN len(fs) < 4 THEN 'too_few_fields'
           WHEN fs[1] = '' OR fs[2] = '' THEN 'empty_id'
           WHEN NOT regexp_full_match(fs[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                OR NOT coalesce(isfinite(TRY_CAST(fs[3] AS DOUBLE)), false) THEN 'bad_rating'
           WHEN NOT regexp_full_match(fs[4], '[+-]?[0-9]+') OR TRY_CAST(fs[4] AS BIGINT) IS NULL
                THEN 'bad_ts'
         END AS reason
  FROM split
), reviews AS (
  SELECT file_name, line_no, product_id, user_id, rating, ts FROM classified WHERE reason IS NULL
)
"""

PARSE_RATING_LINES_SQL = PARSED_FEED_SQL + "SELECT * FROM reviews"

RATING_LINE_REJECTS_SQL = (
    PARSED_FEED_SQL + "SELECT file_name, line_no, line, reason FROM classified WHERE reason IS NOT NULL"
)

RATING_REJECT_SUMMARY_SQL = PARSED_FEED_SQL + """
SELECT file_name, reason, count(*) AS n_rejected, any_value(n_lines) AS n_lines
FROM classified JOIN (SELECT file_name, count(*) AS n_lines FROM rating_lines GROUP BY file_name) USING (file_name)
WHERE reason IS NOT NULL GROUP BY file_name, reason
"""

PRODUCT_SOURCE_COMPARISON_SQL = PARSED_FEED_SQL + """
, feed AS (SELECT product_id, count(*) AS n, avg(rating) AS mean FROM reviews GROUP BY product_id),
wide AS (
  SELECT product_id, count(*) AS n, avg(score) AS mean
  FROM (SELECT DISTINCT review_id, product_id, score FROM product_reviews) GROUP BY product_id
)
SELECT coalesce(feed.product_id, wide.product_id) AS product_id, coalesce(feed.n, 0) AS n_feed,
       feed.mean AS mean_rating, coalesce(wide.n, 0) AS n_wide, wide.mean AS mean_score
FROM feed FULL JOIN wide ON feed.product_id = wide.product_id
"""

USER_MEAN_RATING_SQL = (
    PARSED_FEED_SQL
    + "SELECT user_id, count(*) AS n_reviews, avg(rating) AS mean_rating FROM reviews GROUP BY user_id"
)

_NORMALIZED_SQL = PARSED_FEED_SQL + """
, normalized AS (
  SELECT *, rating - avg(rating) OVER (PARTITION BY user_id) AS norm_rating FROM reviews
)
"""

NORMALIZE_RATINGS_SQL = (
    _NORMALIZED_SQL
    + "SELECT file_name, line_no, product_id, user_id, rating, norm_rating FROM normalized"
)

MAX_NORMALIZED_RATING_SQL = _NORMALIZED_SQL + """
SELECT product_id, count(*) AS n_reviews, max(norm_rating) AS max_norm_rating
FROM normalized GROUP BY product_id
"""

TOP_PRODUCTS_SQL = _NORMALIZED_SQL + """
SELECT CAST(row_number() OVER (ORDER BY m DESC, product_id) AS INTEGER) AS rank,
       product_id, m AS max_norm_rating
FROM (SELECT product_id, max(norm_rating) AS m FROM normalized GROUP BY product_id)
ORDER BY m DESC, product_id LIMIT 10
"""

USER_PRODUCT_RATINGS_SQL = _NORMALIZED_SQL + """
SELECT user_id, product_id, count(*) AS n_reviews, list_sort(list(norm_rating)) AS norm_ratings
FROM normalized GROUP BY user_id, product_id
"""

REPEATED_USER_PRODUCT_REVIEWS_SQL = PARSED_FEED_SQL + """
SELECT user_id, product_id, count(*) AS n_reviews, min(rating) AS min_rating,
       max(rating) AS max_rating, count(DISTINCT rating) AS n_distinct_ratings
FROM reviews GROUP BY user_id, product_id HAVING count(*) >= 2
"""

HEAVY_REVIEWERS_SQL = PARSED_FEED_SQL + """
SELECT CAST(row_number() OVER (ORDER BY n_reviews DESC, user_id) AS INTEGER) AS rank,
       user_id, n_reviews, n_products, mean_rating
FROM (SELECT user_id, count(*) AS n_reviews, count(DISTINCT product_id) AS n_products,
             avg(rating) AS mean_rating FROM reviews GROUP BY user_id)
ORDER BY n_reviews DESC, user_id LIMIT 20
"""

_MONTHLY_SQL = """
, monthly AS (
  SELECT *, strftime(make_timestamp(ts * 1000000), '%Y-%m') AS month
  FROM {source} WHERE ts >= 0 AND ts < 4102444800
)
"""

MONTHLY_RATING_COUNTS_SQL = PARSED_FEED_SQL + _MONTHLY_SQL.format(source="reviews") + """
SELECT month, count(*) AS n_reviews, count(DISTINCT user_id) AS n_users,
       count(DISTINCT product_id) AS n_products, avg(rating) AS mean_rating
FROM monthly GROUP BY month
"""

TOP_PRODUCTS_PER_MONTH_SQL = _NORMALIZED_SQL + _MONTHLY_SQL.format(source="normalized") + """
SELECT month, rank, product_id, max_norm_rating FROM (
  SELECT month, product_id, m AS max_norm_rating,
         CAST(row_number() OVER (PARTITION BY month ORDER BY m DESC, product_id) AS INTEGER) AS rank
  FROM (SELECT month, product_id, max(norm_rating) AS m FROM monthly GROUP BY month, product_id)
) WHERE rank <= 3
"""

DATASET_SIZE_SQL = """
SELECT count(*) AS n_rows, CAST(least(count(*), 8) AS INTEGER) AS n_partitions FROM rating_lines
"""

TOP_NORMALIZED_PRODUCTS_SQL = TOP_PRODUCTS_SQL
RATING_FEED_INGEST_SQL = PARSE_RATING_LINES_SQL
