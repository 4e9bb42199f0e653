"""Small profiling helpers that need no table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def range_sum(spark: SparkSession, start: int, end: int) -> DataFrame:
    """Sum of the half-open integer range ``[start, end)`` as one row ``total``.

    The range is generated in parallel by ``spark.range`` and summed with a
    partial aggregate per task; the total is a 64-bit integer.
    """
    return spark.range(start, end).agg(F.coalesce(F.sum("id"), F.lit(0)).cast("bigint").alias("total"))
