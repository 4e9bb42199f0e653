"""Heavy hitters in bounded memory, from Spark's own frequent-items summary."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A summary that tracks n words may miss a count by this many n-ths of all occurrences.
ERROR_FACTOR = 4


def heavy_hitters(words: DataFrame, min_share: float, max_error_share: float) -> DataFrame:
    """Words holding at least ``min_share`` of all occurrences, with estimated counts.

    ``words`` has one row per occurrence in column ``word``.  Estimates differ from the
    true counts by at most ``max_error_share`` of the total.  Every word at or above
    ``min_share`` is reported, and none below ``min_share - 2 * max_error_share``.
    Returns ``word, n_estimate``.
    """
    least_share = min_share - max_error_share
    most = ceil(1 / (least_share - max_error_share))
    tracked = max(most, ceil(ERROR_FACTOR / max_error_share))
    summary = words.agg(F.expr(f"approx_top_k(word, {most}, {tracked})").alias("top"), F.count("word").alias("total"))
    found = summary.select("total", F.inline("top").alias("word", "n_estimate"))
    return found.where(F.col("n_estimate") >= least_share * F.col("total")).select("word", "n_estimate")
