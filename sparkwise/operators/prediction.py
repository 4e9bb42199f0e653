"""Predicted ratings: a mean, an offset for each user and product, and learned taste factors.

How far an offset follows its own reviews is learned from the data: the variance between
users (or products) is set against the noise within them, so where users don't differ the
offsets vanish instead of repeating chance.  Alternating least squares then learns factors
from what the offsets leave over.  How much they count is measured on a fifth of the pairs
that a first fit hasn't seen.

Ids that never occurred have no offset and no factors; their prediction rests on the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwise.operators.joins import materialize, skew_split_join

RANK = 8
ROUNDS = 5
REGULARISATION = 0.1
HELD_OUT = 5
SEED = 42


@dataclass
class RatingModel:
    """``users`` and ``products`` have one row per id: its number of ratings, offset and factors."""

    mean: float
    factor_weight: float
    users: DataFrame
    products: DataFrame

    def predict(self, rows: DataFrame) -> DataFrame:
        """``rows`` (user_id, product_id, ...) with ``predicted_rating``, never null."""
        joined = skew_split_join(rows, self.users, "user_id", "_user_n")
        joined = skew_split_join(joined, self.products, "product_id", "_product_n")
        taste = _product_of(F.col("_user_factors"), F.col("_product_factors"))
        parts = [F.coalesce(c, F.lit(0.0)) for c in (F.col("_user_offset"), F.col("_product_offset"), taste * self.factor_weight)]
        return joined.select(*rows.columns, sum(parts, F.lit(self.mean)).alias("predicted_rating"))


def _product_of(left: Column, right: Column) -> Column:
    """Dot product of two arrays; null if one is null."""
    terms = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    return F.aggregate(terms, F.lit(0.0), lambda total, x: total + x)


def numbered_ids(rows: DataFrame, key: str, number: str) -> DataFrame:
    """Every distinct value of a column with a number from 0, without gaps."""
    ids = materialize(
        rows.select(key).distinct().select(key, F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_place"))
    )
    parts = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
    # One row for each partition.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_start"))
    return ids.join(starts, "_part").select(key, (F.col("_start") + F.col("_place")).cast("int").alias(number))


def _offsets(pairs: DataFrame, key: str) -> DataFrame:
    """Per value of ``key``: its number of ratings, and its mean residual drawn towards 0."""
    stats = materialize(pairs.groupBy(key).agg(F.sum("n").alias("_n"), F.sum("total").alias("_total"), F.sum("squares").alias("_squares")))
    own = F.col("_total") * F.col("_total") / F.col("_n")
    all_ids = stats.agg(
        F.count(F.lit(1)).alias("ids"),
        F.sum("_n").alias("n"),
        F.sum(F.col("_n") * F.col("_n").cast("double")).alias("n_squared"),
        F.sum(own).alias("between"),
        F.sum("_squares").alias("squares"),
    ).first()
    noise = (all_ids.squares - all_ids.between) / max(all_ids.n - all_ids.ids, 1)
    spread = (all_ids.between - all_ids.ids * noise) / max(all_ids.n - all_ids.n_squared / all_ids.n, 1.0)
    # As many ratings as it takes until an id's own mean counts half; endless if ids don't differ.
    half = max(noise, 0.0) / spread if spread > 0 else float("inf")
    return stats.select(key, "_n", (F.col("_total") / (F.col("_n") + F.lit(half))).alias("_offset"))


def _less(pairs: DataFrame, offsets: DataFrame, key: str) -> DataFrame:
    """The pairs with every rating lowered by the offset of its user or product."""
    joined, by = skew_split_join(pairs, offsets, key, "_n"), F.col("_offset")
    squares = F.col("squares") - 2 * by * F.col("total") + F.col("n") * by * by
    return materialize(joined.withColumn("squares", squares).withColumn("total", F.col("total") - F.col("n") * by).select(*pairs.columns))


def _factors(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Factors by user number and by product number."""
    als = ALS(
        rank=RANK, maxIter=ROUNDS, regParam=REGULARISATION, seed=SEED, userCol="user_no", itemCol="product_no", ratingCol="residual"
    )
    model = als.fit(pairs.select("user_no", "product_no", "residual"))
    return (
        model.userFactors.select(F.col("id").alias("user_no"), F.col("features").alias("_user_factors")),
        model.itemFactors.select(F.col("id").alias("product_no"), F.col("features").alias("_product_factors")),
    )


def fit_ratings(reviews: DataFrame) -> RatingModel:
    """Learn from ``reviews`` (user_id, product_id, rating); there must be at least one."""
    pairs = reviews.groupBy("user_id", "product_id").agg(
        F.count("rating").alias("n"), F.sum("rating").alias("total"), F.sum(F.col("rating") * F.col("rating")).alias("squares")
    )
    pairs = materialize(pairs)
    mean = pairs.agg(F.sum("total") / F.sum("n")).first()[0]
    if mean is None:
        raise ValueError("there are no reviews to learn from")
    squares = F.col("squares") - 2 * mean * F.col("total") + F.col("n") * mean * mean
    pairs = pairs.withColumn("squares", squares).withColumn("total", F.col("total") - F.col("n") * mean)
    products = _offsets(pairs, "product_id")
    pairs = _less(pairs, products, "product_id")
    users = _offsets(pairs, "user_id")
    pairs = _less(pairs, users, "user_id")

    users = users.join(numbered_ids(users, "user_id", "user_no"), "user_id")
    products = products.join(numbered_ids(products, "product_id", "product_no"), "product_id")
    numbered = skew_split_join(pairs, users.select("user_id", "_n", "user_no"), "user_id", "_n").drop("_n")
    numbered = skew_split_join(numbered, products.select("product_id", "_n", "product_no"), "product_id", "_n")
    held_out = F.pmod(F.xxhash64("user_id", "product_id"), F.lit(HELD_OUT)) == 0
    residuals = materialize(
        numbered.select("user_no", "product_no", "n", (F.col("total") / F.col("n")).alias("residual"), held_out.alias("held_out"))
    )
    weight = 0.0
    if not residuals.where("not held_out").isEmpty():
        by_user, by_product = _factors(residuals.where("not held_out"))
        unseen = residuals.where("held_out").join(by_user, "user_no").join(by_product, "product_no")
        taste = _product_of(F.col("_user_factors"), F.col("_product_factors"))
        fit = unseen.withColumn("taste", taste).agg(
            F.sum(F.col("n") * F.col("taste") * F.col("residual")).alias("shared"),
            F.sum(F.col("n") * F.col("taste") * F.col("taste")).alias("own"),
        ).first()
        weight = min(max(fit.shared / fit.own, 0.0), 1.0) if fit.own else 0.0
    by_user, by_product = _factors(residuals)
    return RatingModel(
        mean,
        weight,
        materialize(users.join(by_user, "user_no", "left").select("user_id", F.col("_n").alias("_user_n"), F.col("_offset").alias("_user_offset"), "_user_factors")),
        materialize(
            products.join(by_product, "product_no", "left").select(
                "product_id", F.col("_n").alias("_product_n"), F.col("_offset").alias("_product_offset"), "_product_factors"
            )
        ),
    )
