"""Counts with all subtotals, rolled up from the finest level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwise.operators.joins import materialize

# Distinct counts are exact up to 2^14 and have a standard error of 0.8% beyond.
SKETCH_LOG_SIZE = 14


def count_cube(rows: DataFrame, dimensions: list[str], distinct: str) -> DataFrame:
    """Rows and distinct values of a column for every combination of ``dimensions`` and every subtotal.

    A null stands for all values of its column, so rows with a null in a dimension are
    left out.  The rows are read once: each finest combination keeps its count and a
    sketch of its distinct values, and subtotals merge those.  A value in several
    combinations counts once in their subtotal.
    """
    known = rows.dropna(subset=dimensions)
    finest = known.groupBy(*dimensions).agg(
        F.count(F.lit(1)).alias("_n"), F.theta_sketch_agg(distinct, SKETCH_LOG_SIZE).alias("_sketch")
    )
    merged = F.theta_sketch_estimate(F.theta_union_agg("_sketch", SKETCH_LOG_SIZE))
    return materialize(finest).cube(*dimensions).agg(F.sum("_n").alias("n_rows"), merged.cast("bigint").alias("n_distinct"))
