"""Joins of per-key summaries back to large tables.

* A *summary* (one row per file, per cluster, per product...) is written once with
  ``materialize`` and joined as a table.  Spark then knows its size in bytes and
  broadcasts it if it is small; else it is a shuffle join, whose large partitions
  adaptive execution splits.
* A per-key statistic is joined back to the rows it was computed from, and one
  key may own a large share of all rows (a heavy user, a hot product).
  ``skew_split_join`` finds the keys that own at least ``hot_share`` of the
  rows - there can be at most ``1 / hot_share`` of them, so that set has a
  proven size bound - and attaches their stats through a broadcast, leaving
  only the long tail for the shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwise.session import work_path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a table in the shared scratch folder and read it back.

    This cuts lineage like ``checkpoint()`` but computes the input a single
    time (an RDD checkpoint recomputes an uncached input to write it), and the
    written table survives the loss of any executor.
    """
    path = work_path(df.sparkSession, "scratch", unique=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def skew_split_join(
    rows: DataFrame,
    stats: DataFrame,
    key: str | list[str],
    weight_col: str,
    hot_share: float = 0.001,
    partitions: int | None = None,
) -> DataFrame:
    """Attach per-key ``stats`` to every row of ``rows`` without a hot partition.

    ``stats`` has one row per key and a ``weight_col`` counting the rows of
    ``rows`` with that key.  Keys whose weight is at least ``hot_share`` of the
    total (a scalar subquery, so no driver round trip) are at most
    ``1 / hot_share`` in number; their stats are broadcast and attached to
    their rows map-side.  All other rows take one shuffle join with the stats.
    In that join a hot row's key is replaced by null plus a hash of the row,
    so hot rows match nothing there and spread evenly over the partitions
    instead of landing in one.  The rows are scanned once.  ``partitions`` sets the
    number of partitions of the shuffle join.
    """
    keys = [key] if isinstance(key, str) else list(key)
    stat_cols = [c for c in stats.columns if c not in keys]
    total = stats.select(F.sum(weight_col)).scalar()
    hot = stats.where(F.col(weight_col) >= total * F.lit(hot_share))
    hot_side = F.broadcast(
        hot.select(
            *keys,
            *[F.col(c).alias(f"__hot_{c}") for c in stat_cols],
            F.lit(True).alias("__is_hot"),
        )
    )
    tagged = rows.join(hot_side, keys, "left")
    is_hot = F.col("__is_hot").isNotNull()
    route = [F.when(is_hot, F.lit(None)).otherwise(F.col(k)).alias(f"__key_{k}") for k in keys]
    salt = F.when(is_hot, F.xxhash64(*[F.col(c) for c in rows.columns])).otherwise(F.lit(0).cast("long"))
    tagged = tagged.select("*", *route, salt.alias("__salt"))
    cold_side = stats.select(
        *[F.col(k).alias(f"__key_{k}") for k in keys],
        F.lit(0).cast("long").alias("__salt"),
        *[F.col(c).alias(f"__cold_{c}") for c in stat_cols],
    )
    join_keys = [f"__key_{k}" for k in keys] + ["__salt"]
    if partitions:
        tagged, cold_side = tagged.repartition(partitions, *join_keys), cold_side.repartition(partitions, *join_keys)
    joined = tagged.join(cold_side, join_keys, "left")
    return joined.select(
        *rows.columns,
        *[F.coalesce(F.col(f"__hot_{c}"), F.col(f"__cold_{c}")).alias(c) for c in stat_cols],
    )
