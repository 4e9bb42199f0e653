"""Scores predicted from words: a sparse linear model over the words of a text.

Most words say nothing about a score, and with many words some seem to by chance.
The penalty on each word's weight is set just above what chance alone would give, so
such words get no weight, and where no word matters the prediction is the mean score.

Texts without any word get the model's base score.
"""

from __future__ import annotations

from math import log, sqrt

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words go by hash into a fixed number of places, so the model's size doesn't grow with the vocabulary.
WORD_PLACES = 1 << 18
MAX_ROUNDS = 50


def _with_words(texts: DataFrame, text: Column) -> DataFrame:
    """Add ``_words``: which places the lower-cased words of a text take."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    places = HashingTF(numFeatures=WORD_PLACES, binary=True, inputCol="_tokens", outputCol="_words")
    return places.transform(texts.withColumn("_tokens", words)).drop("_tokens")


def fit_scores(texts: DataFrame, text: Column, score: str) -> LinearRegressionModel:
    """Learn from the rows of ``texts`` that have a score; there must be at least one."""
    scored = texts.where(F.col(score).isNotNull()).withColumn("_score", F.col(score).cast("double"))
    spread = scored.agg(F.count("_score").alias("n"), F.coalesce(F.stddev_pop("_score"), F.lit(0.0)).alias("sd")).first()
    if spread.n == 0:
        raise ValueError("there are no scored texts to learn from")
    by_chance = spread.sd * sqrt(2 * log(WORD_PLACES) / spread.n)
    model = LinearRegression(
        featuresCol="_words", labelCol="_score", predictionCol="predicted_score",
        elasticNetParam=1.0, regParam=by_chance, maxIter=MAX_ROUNDS,
    )
    return model.fit(_with_words(scored, text).select("_words", "_score"))


def predict_scores(model: LinearRegressionModel, texts: DataFrame, text: Column) -> DataFrame:
    """``texts`` with ``predicted_score``, which rests on the words alone and is never null."""
    predicted = model.transform(_with_words(texts, text))
    return predicted.select(*texts.columns, "predicted_score")
