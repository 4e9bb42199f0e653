"""Rating analytics: per-user means, user-normalised ratings, top products.

A normalised rating is the rating minus the mean of all ratings by the same
user.  The product ranking only needs, per product, the largest normalised
rating, and ``max(rating - mean_u) = max_u(max_rating(u, p) - mean_u)``, so the
ranking is computed from two pre-aggregated tables - per user and per
(user, product) - instead of from every review.  Both aggregates are partial
(map-side) aggregations, which absorb hot users and hot products before any
shuffle; the join between them splits out heavy users (``skew_split_join``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkwise.operators.joins import materialize, skew_split_join

MONTH_FLOOR_TS = 0
MONTH_CEILING_TS = 4102444800  # 2100-01-01T00:00:00Z, exclusive


def user_mean_rating(reviews: DataFrame) -> DataFrame:
    """``user_id, n_reviews, mean_rating`` over all reviews, repeats included."""
    return reviews.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("rating").alias("mean_rating")
    )


def _user_stats(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_user_n"), F.avg("rating").alias("_user_mean")
    )


def normalize_ratings(reviews: DataFrame) -> DataFrame:
    """Every review with ``norm_rating = rating - mean rating of its user``.

    The user mean comes from a grouped aggregate joined back on ``user_id``; a
    window over ``user_id`` would put a heavy user's reviews in one task.  The
    per-user table is written once, so the reviews are read twice in all: once
    for the means and once for the join.
    """
    joined = skew_split_join(reviews, materialize(_user_stats(reviews)), "user_id", "_user_n")
    return joined.withColumn("norm_rating", F.col("rating") - F.col("_user_mean")).drop(
        "_user_n", "_user_mean"
    )


def user_product_ratings(reviews: DataFrame) -> DataFrame:
    """Per (user, product): review count and the sorted list of normalised ratings."""
    return (
        normalize_ratings(reviews)
        .groupBy("user_id", "product_id")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.sort_array(F.collect_list("norm_rating")).alias("norm_ratings"),
        )
    )


def _pair_maxima(reviews: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Per (user, product[, extra keys]): largest rating, review count and rating sum.

    This is the only pass over the reviews of the ranking jobs.  It is written
    once to the shared folder, so the per-user means and the hot-key join read
    this (much smaller) table instead of scanning the reviews again.
    """
    keys = ["user_id", "product_id", *(extra_keys or [])]
    return materialize(
        reviews.groupBy(*keys).agg(
            F.max("rating").alias("_max_rating"),
            F.count(F.lit(1)).alias("_pair_n"),
            F.sum("rating").alias("_pair_sum"),
        )
    )


def _user_stats_from_pairs(pairs: DataFrame) -> DataFrame:
    """Per user: review count and mean rating, summed from the pair aggregates."""
    return pairs.groupBy("user_id").agg(
        F.sum("_pair_n").alias("_user_n"),
        (F.sum("_pair_sum") / F.sum("_pair_n")).alias("_user_mean"),
    )


def max_normalized_rating(reviews: DataFrame) -> DataFrame:
    """Per product: ``n_reviews`` and the scalar maximum normalised rating."""
    pairs = _pair_maxima(reviews)
    users = _user_stats_from_pairs(pairs)
    joined = skew_split_join(pairs, users, "user_id", "_user_n")
    return joined.groupBy("product_id").agg(
        F.sum("_pair_n").alias("n_reviews"),
        F.max(F.col("_max_rating") - F.col("_user_mean")).alias("max_norm_rating"),
    )


def rank_top(
    df: DataFrame, t: int, order: list, rank_col: str = "rank"
) -> DataFrame:
    """The first ``t`` rows in ``order`` with ``rank`` 1..t (a top-k, not a full sort)."""
    top = df.orderBy(*order).limit(t)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_products(reviews: DataFrame, t: int = 10) -> DataFrame:
    """The ``t`` products with the largest maximum normalised rating, ties by id."""
    ranked = rank_top(
        max_normalized_rating(reviews),
        t,
        [F.desc("max_norm_rating"), F.asc("product_id")],
    )
    return ranked.select("rank", "product_id", "max_norm_rating")


def month_of(ts_col: str = "ts"):
    """``'YYYY-MM'`` of epoch seconds in UTC, independent of the session time zone."""
    day = F.date_from_unix_date(F.floor(F.col(ts_col) / F.lit(86400)).cast("int"))
    return F.date_format(day, "yyyy-MM")


def with_month(reviews: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Reviews with a ``month`` column, leaving out times before 1970 or from 2100 on."""
    in_range = (F.col(ts_col) >= F.lit(MONTH_FLOOR_TS)) & (F.col(ts_col) < F.lit(MONTH_CEILING_TS))
    return reviews.where(in_range).withColumn("month", month_of(ts_col))


def top_products_per_month(reviews: DataFrame, t: int = 3) -> DataFrame:
    """Per calendar month, the ``t`` products with the largest maximum normalised rating.

    User means span all months (reviews whose time has no month still count
    toward their user's mean); the per-month maxima are built from
    (user, product, month) pre-aggregates, and the per-month top ``t`` uses a
    ``row_number`` filter that Spark evaluates as a partial group limit before
    the shuffle.
    """
    in_range = (F.col("ts") >= F.lit(MONTH_FLOOR_TS)) & (F.col("ts") < F.lit(MONTH_CEILING_TS))
    monthly = reviews.withColumn("month", F.when(in_range, month_of("ts")))
    pairs = _pair_maxima(monthly, ["month"])
    users = _user_stats_from_pairs(pairs)
    joined = skew_split_join(pairs.where(F.col("month").isNotNull()), users, "user_id", "_user_n")
    per_month = joined.groupBy("month", "product_id").agg(
        F.max(F.col("_max_rating") - F.col("_user_mean")).alias("max_norm_rating")
    )
    w = Window.partitionBy("month").orderBy(F.desc("max_norm_rating"), F.asc("product_id"))
    return (
        per_month.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= t)
        .select("month", "rank", "product_id", "max_norm_rating")
    )


def repeated_user_product_reviews(reviews: DataFrame) -> DataFrame:
    """(user, product) pairs with at least two reviews and their rating spread."""
    return (
        reviews.groupBy("user_id", "product_id")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
            F.count_distinct("rating").alias("n_distinct_ratings"),
        )
        .where(F.col("n_reviews") >= 2)
    )


def heavy_reviewers(reviews: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` users with the most reviews, ties by user id, with their mean rating."""
    per_user = reviews.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("product_id").alias("n_products"),
        F.avg("rating").alias("mean_rating"),
    )
    ranked = rank_top(per_user, n, [F.desc("n_reviews"), F.asc("user_id")])
    return ranked.select("rank", "user_id", "n_reviews", "n_products", "mean_rating")


def monthly_rating_counts(reviews: DataFrame) -> DataFrame:
    """Per review month: reviews, distinct users, distinct products, mean rating."""
    return (
        with_month(reviews)
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("product_id").alias("n_products"),
            F.avg("rating").alias("mean_rating"),
        )
    )


def rating_quantiles(
    values: DataFrame,
    col: str,
    probabilities: list[float],
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna) as rows ``q, value``.

    The rank error is at most ``n / accuracy``; each value occurs in the data.
    """
    qs = F.array(*[F.lit(float(q)) for q in probabilities])
    summary = values.agg(F.percentile_approx(col, qs, accuracy).alias("_values"))
    return summary.select(
        F.inline(F.arrays_zip(qs.alias("q"), F.col("_values").alias("value")))
    ).select(F.col("q").cast("double"), F.col("value").cast("double"))


def dataset_size(df: DataFrame, partitions: int) -> DataFrame:
    """Deal rows out over ``partitions`` partitions in turn; report rows and non-empty partitions.

    Every row gets its number in the table: its place in its scan partition after
    all rows of the partitions before.  So no partition stays empty while there
    are rows enough, however the input was split.
    """
    place = F.monotonically_increasing_id()
    rows = materialize(df.select(F.spark_partition_id().alias("_part"), place.alias("_place")))
    parts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
    # One row for each scan partition.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    number = F.col("_start") + F.col("_place") - F.col("_first")
    target = (number % partitions).cast("int")
    dealt = rows.join(starts, "_part").select(target.alias("_target"))
    spread = dealt.repartitionById(partitions, F.col("_target")).select(F.spark_partition_id().alias("_pid"))
    return spread.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("_pid").cast("int").alias("n_partitions"),
    )
