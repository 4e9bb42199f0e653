"""Predicted ratings and scores of later reviews, learned from earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwise.operators.joins import materialize, skew_split_join
from sparkwise.operators.prediction import fit_ratings
from sparkwise.operators.ratings import user_mean_rating
from sparkwise.operators.reviews import distinct_reviews
from sparkwise.operators.text_scores import fit_scores, predict_scores
from sparkwise.plans.common import report
from sparkwise.plans.ratings import FEED
from sparkwise.sources.ratings import parse_rating_lines
from sparkwise.sources.tables import read_table

SPLIT_TS = 1_609_459_200  # 2021-01-01T00:00:00Z


def predict_later_ratings(reviews: DataFrame, split_ts: int = SPLIT_TS) -> tuple[DataFrame, dict]:
    """Predict the ratings from ``split_ts`` on from user and product alone; learn from those before.

    Returns the later reviews with ``predicted_rating``, and the root mean squared errors
    of the predictions and of a simple rule: the user's past mean, or else the overall one.
    """
    past, later = reviews.where(F.col("ts") < split_ts), reviews.where(F.col("ts") >= split_ts)
    model = fit_ratings(past)
    predicted = materialize(model.predict(later))
    means = materialize(user_mean_rating(past))
    compared = skew_split_join(predicted, means, "user_id", "n_reviews")
    simple = F.coalesce("mean_rating", F.lit(model.mean))

    def error(guess):
        return F.sqrt(F.avg((guess - F.col("rating")) ** 2))

    errors = compared.agg(error(F.col("predicted_rating")).alias("model"), error(simple).alias("simple_rule")).first()
    figures = report("rating_prediction", **errors.asDict(), factor_weight=model.factor_weight)
    return predicted, figures


def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review from 2021 on with the rating that earlier reviews let expect."""
    predicted, _ = predict_later_ratings(parse_rating_lines(read_table(spark, data_dir, FEED)))
    return predicted.select("file_name", "line_no", "user_id", "product_id", "rating", "predicted_rating")


def predict_newer_scores(reviews: DataFrame, split_ts: int = SPLIT_TS) -> tuple[DataFrame, dict]:
    """Predict the scores of wide reviews that arrived from ``split_ts`` on; learn from those before.

    Returns the newer reviews with ``predicted_score``, and the root mean squared errors of
    the predictions and of a simple rule, the mean past score, over those that have a score.
    """
    rows = materialize(distinct_reviews(reviews, ["review_id", "summary", "body", "score", "ingested_at"]))
    text = F.concat_ws(" ", "summary", "body")
    is_past = F.unix_seconds("ingested_at") < split_ts
    past, newer = rows.where(is_past), rows.where(~is_past)
    model = fit_scores(past, text, "score")
    predicted = materialize(predict_scores(model, newer, text).select("review_id", "score", "predicted_score"))
    mean = past.agg(F.avg("score")).first()[0]
    errors = predicted.agg(
        F.sqrt(F.avg((F.col("predicted_score") - F.col("score")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(mean) - F.col("score")) ** 2)).alias("simple_rule"),
    ).first()
    words = model.coefficients.numNonzeros()
    return predicted, report("review_score_from_text", **errors.asDict(), telling_words=words)


def review_score_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each wide review that arrived from 2021 on with the score that its words let expect."""
    predicted, _ = predict_newer_scores(read_table(spark, data_dir, "product_reviews"))
    return predicted
