"""Jobs that set reviews in their time: the last known score, recent means, counts by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwise.operators.ratings import with_month
from sparkwise.operators.reviews import distinct_reviews
from sparkwise.operators.subtotals import count_cube
from sparkwise.operators.timelines import last_before, recent_means
from sparkwise.plans.ratings import FEED, PARSED_FEED_SQL
from sparkwise.plans.reviews import REVIEWS
from sparkwise.sources.ratings import parse_rating_lines
from sparkwise.sources.tables import read_table

REVIEW_COLUMNS = ["file_name", "line_no", "product_id", "ts", "rating"]
RECENT_DAYS = 30


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_rating_lines(read_table(spark, data_dir, FEED))


def last_score_before_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed review with the wide score of its product that had last reached the store by then."""
    columns = ["review_id", "product_id", "score", "ingested_at"]
    scores = distinct_reviews(read_table(spark, data_dir, REVIEWS), columns).where("score is not null")
    found = last_before(_feed(spark, data_dir).select(*REVIEW_COLUMNS), scores, "product_id", "ts", "ingested_at")
    return found.select(
        *REVIEW_COLUMNS,
        F.col("last.review_id").alias("last_review_id"),
        F.col("last.score").alias("last_score"),
        F.col("last.ingested_at").alias("last_ingested_at"),
    )


def recent_product_ratings(spark: SparkSession, data_dir: str, days: int = RECENT_DAYS) -> DataFrame:
    """Each review beside its product's number and mean of ratings in the days up to it."""
    reviews = with_month(_feed(spark, data_dir)).select(*REVIEW_COLUMNS)
    return recent_means(reviews, "product_id", "ts", "rating", days)


def review_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and reviewers by month, product and source, with every subtotal."""
    feed = _feed(spark, data_dir).select("product_id", "user_id", "ts", F.lit("feed").alias("source"))
    columns = ["review_id", "product_id", "user_id", "review_time"]
    wide = distinct_reviews(read_table(spark, data_dir, REVIEWS), columns).where("review_time != 0")
    wide = wide.select("product_id", "user_id", F.col("review_time").alias("ts"), F.lit("wide").alias("source"))
    cube = count_cube(with_month(feed.unionByName(wide)), ["month", "product_id", "source"], "user_id")
    return cube.withColumnsRenamed({"n_rows": "n_reviews", "n_distinct": "n_users_estimate"})


# DuckDB statements that state the same results over views named after the tables.

LAST_SCORE_BEFORE_REVIEW_SQL = PARSED_FEED_SQL + """
, scores AS (
  SELECT product_id, ingested_at, epoch_us(ingested_at)::HUGEINT AS us, max(review_id) AS review_id,
         arg_max(score, review_id) AS score
  FROM product_reviews WHERE score IS NOT NULL GROUP BY ALL
)
SELECT file_name, line_no, r.product_id, ts, rating, s.review_id AS last_review_id, s.score AS last_score,
       s.ingested_at AS last_ingested_at
FROM (SELECT *, ts::HUGEINT * 1000000 AS us FROM reviews) r
ASOF LEFT JOIN scores s ON r.product_id = s.product_id AND r.us > s.us
"""

RECENT_PRODUCT_RATINGS_SQL = PARSED_FEED_SQL + """
SELECT file_name, line_no, product_id, ts, rating, count(*) OVER recent AS n_recent, avg(rating) OVER recent AS mean_recent
FROM reviews WHERE ts >= 0 AND ts < 4102444800
WINDOW recent AS (PARTITION BY product_id ORDER BY ts RANGE BETWEEN 2591999 PRECEDING AND CURRENT ROW)
"""

# With exact numbers of reviewers, which the job estimates.
REVIEW_CUBE_SQL = PARSED_FEED_SQL + """
, timed AS (
  SELECT product_id, user_id, ts, 'feed' AS source FROM reviews
  UNION ALL
  SELECT product_id, user_id, review_time, 'wide' FROM (SELECT DISTINCT * FROM product_reviews WHERE review_time <> 0)
), monthly AS (
  SELECT *, strftime(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INT), '%Y-%m') AS month
  FROM timed WHERE ts >= 0 AND ts < 4102444800
)
SELECT month, product_id, source, count(*) AS n_reviews, count(DISTINCT user_id) AS n_users
FROM monthly GROUP BY CUBE (month, product_id, source)
"""
