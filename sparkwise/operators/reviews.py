"""Wide review analytics (``product_reviews``: one row per delivered review).

Redeliveries repeat a row exactly, ``review_id`` included, so "distinct reviews"
means one row per ``review_id``.  Because copies are identical, de-duplication
is a hash ``distinct`` over the columns a job needs: copies collapse map-side
before the shuffle, with no sort; later steps then group by product or user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkwise.operators.ratings import rank_top
from sparkwise.operators.joins import skew_split_join

TWO_DAYS = 172800


def distinct_reviews(reviews: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``review_id``, relying on rows that share a review id being identical."""
    cols = list(columns or reviews.columns)
    if "review_id" not in cols:
        cols = ["review_id", *cols]
    return reviews.select(*cols).distinct()


def describe_column(df: DataFrame, col: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of a numeric column, as numbers."""
    c = F.col(col)
    return df.agg(
        F.lit(col).alias("col_name"),
        F.count(c).alias("n"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("stddev"),
        F.min(c).cast("double").alias("min"),
        F.max(c).cast("double").alias("max"),
    )


def filter_equals(df: DataFrame, col: str, literal: str) -> DataFrame:
    """Rows whose column equals a text literal, compared as a number for numeric columns.

    ``'5.0'`` against an integer column keeps the rows equal to 5; under ANSI
    mode a direct ``int = '5.0'`` comparison would fail, so the literal is
    converted to a double first.
    """
    dtype = dict(df.dtypes)[col]
    numeric = dtype in {"tinyint", "smallint", "int", "bigint", "float", "double"} or dtype.startswith("decimal")
    if numeric:
        return df.where(F.col(col).cast("double") == F.lit(float(literal)))
    return df.where(F.col(col) == F.lit(literal))


def preview(df: DataFrame, n: int, order: list[str]) -> DataFrame:
    """The first ``n`` rows in ``order`` with ``rn`` 1..n."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rn", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rn", *df.columns
    )


def product_score_summary(reviews: DataFrame) -> DataFrame:
    """Per product: distinct reviews, scored reviews, mean score, helpfulness sums."""
    distinct = distinct_reviews(
        reviews.select("review_id", "product_id", "score", "helpful_yes", "helpful_total")
    )
    return distinct.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count("score").alias("n_scored"),
        F.avg("score").alias("mean_score"),
        F.sum("helpful_yes").cast("bigint").alias("helpful_yes"),
        F.sum("helpful_total").cast("bigint").alias("helpful_total"),
    )


def top_products_by_score(reviews: DataFrame, t: int = 10) -> DataFrame:
    """Top ``t`` products by maximum user-normalised score over distinct scored reviews."""
    distinct = distinct_reviews(reviews.select("review_id", "product_id", "user_id", "score")).where(
        F.col("score").isNotNull()
    )
    users = distinct.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_user_n"), F.avg("score").alias("_user_mean")
    )
    pairs = distinct.groupBy("user_id", "product_id").agg(F.max("score").alias("_max_score"))
    joined = skew_split_join(pairs, users, "user_id", "_user_n")
    per_product = joined.groupBy("product_id").agg(
        F.max(F.col("_max_score") - F.col("_user_mean")).alias("max_norm_rating")
    )
    ranked = rank_top(per_product, t, [F.desc("max_norm_rating"), F.asc("product_id")])
    return ranked.select("rank", "product_id", "max_norm_rating")


def cross_posted_reviews(reviews: DataFrame) -> DataFrame:
    """Groups of distinct reviews by one user with one exact body on several products.

    The body is reduced to a 64-bit hash plus its length for grouping, so the
    shuffle carries fixed-size keys instead of review texts; the text itself is
    compared again within each candidate group, so a hash collision cannot
    merge different bodies.
    """
    distinct = distinct_reviews(reviews.select("review_id", "user_id", "product_id", "body")).where(
        F.col("body").isNotNull() & (F.col("body") != "")
    )
    keyed = distinct.withColumn("_h", F.xxhash64("body")).withColumn("_len", F.length("body"))
    candidates = (
        keyed.groupBy("user_id", "_h", "_len")
        .agg(F.count_distinct("product_id").alias("_np"))
        .where(F.col("_np") >= 2)
        .drop("_np")
    )
    members = keyed.join(candidates, ["user_id", "_h", "_len"], "left_semi")
    return (
        members.groupBy("user_id", "body")
        .agg(
            F.min("review_id").alias("first_review_id"),
            F.count(F.lit(1)).alias("n_reviews"),
            F.count_distinct("product_id").alias("n_products"),
        )
        .where(F.col("n_products") >= 2)
        .select("first_review_id", "user_id", "n_reviews", "n_products")
    )


def late_reviews(reviews: DataFrame, max_delay_seconds: int = TWO_DAYS) -> DataFrame:
    """Distinct reviews that reached the store more than ``max_delay_seconds`` after their date."""
    distinct = distinct_reviews(reviews.select("review_id", "product_id", "review_time", "ingested_at"))
    delay = F.unix_seconds(F.col("ingested_at")) - F.col("review_time")
    return (
        distinct.where(F.col("review_time") != 0)
        .withColumn("delay_seconds", delay.cast("bigint"))
        .where(F.col("delay_seconds") > F.lit(max_delay_seconds))
        .select("review_id", "product_id", "review_time", "ingested_at", "delay_seconds")
    )


def approx_distinct_per_key(df: DataFrame, key: str, col: str, log2_size: int = 14) -> DataFrame:
    """HyperLogLog distinct count of ``col`` per ``key``; small sketches keep their items, so they are exact."""
    sketch = F.hll_sketch_agg(col, log2_size)
    return df.groupBy(key).agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("n_estimate"))
