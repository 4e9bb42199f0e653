"""Each row set beside what came before it, without one task per key.

A window over a product would put a hot product's whole history into one task.  These
operators cut time into days instead.  A day of one product is one group, and what
earlier days hand on to it is a single row, put in front of the day's own rows.  All
frames only grow, so a day of n rows takes n steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwise.operators.joins import materialize

DAY = 86_400
MICROS = 1_000_000
# Beyond all timestamps, in seconds: nothing happens out there.
FAR = 300_000_000_000
FAR_GROUPS = 256


def _day(seconds: Column, row: Column) -> Column:
    """Day number of a time; impossible times are spread over groups beyond all days."""
    spread = F.pmod(F.xxhash64(row), F.lit(FAR_GROUPS)) + FAR // DAY + 1
    return F.when(seconds >= FAR, spread).when(seconds <= -FAR, -spread).otherwise(F.floor(seconds / DAY))


def last_before(events: DataFrame, changes: DataFrame, key: str, seconds: str, changed_at: str) -> DataFrame:
    """Every row of ``events`` with the last row of ``changes`` of the same key before it, as struct ``last``.

    ``seconds`` is the events' time (whole epoch seconds, any 64-bit number) and
    ``changed_at`` the changes' timestamp.  A change at the very same time doesn't
    count; of several at one time the one with the largest remaining columns, taken in
    their order, wins.  ``last`` is null where nothing came before, or the key is null.
    """
    at = F.col(seconds)
    marked = events.select(
        F.col(key).alias("_key"),
        _day(at, F.struct(*events.columns)).alias("_day"),
        (F.greatest(F.least(at, F.lit(FAR)), F.lit(-FAR)) * MICROS).alias("_at"),
        F.struct(*events.columns).alias("_event"),
        F.lit(None).alias("_change"),
    )
    change = F.struct(changed_at, *[c for c in changes.columns if c not in (key, changed_at)])
    changed = changes.where(F.col(key).isNotNull() & F.col(changed_at).isNotNull()).select(
        F.col(key).alias("_key"),
        F.floor(F.unix_micros(changed_at) / (DAY * MICROS)).alias("_day"),
        F.unix_micros(changed_at).alias("_at"),
        F.lit(None).alias("_event"),
        change.alias("_change"),
    )
    rows = marked.unionByName(changed)
    # What each day starts with: one row for each key and day.
    days = rows.groupBy("_key", "_day").agg(F.max("_change").alias("_change"))
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(
        "_key", "_day", F.lit(-2 * FAR * MICROS).alias("_at"), F.lit(None).alias("_event"), F.max("_change").over(earlier).alias("_change")
    )
    # At equal times events come first.
    in_day = Window.partitionBy("_key", "_day").orderBy("_at", F.col("_change").isNotNull())
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.unionByName(carried.where("_change is not null")).withColumn("last", F.max("_change").over(so_far))
    return placed.where("_event is not null").select("_event.*", "last")


def recent_means(rows: DataFrame, key: str, seconds: str, value: str, days: int = 30) -> DataFrame:
    """Every row with the number and mean of its key's values in the ``days`` days up to it.

    The time frame ends with the row's own second and is open at its start.  It is put
    together from three sums: the row's day so far, the whole days before, and the end
    of the day in which the frame starts.  Nothing is subtracted, so a huge value leaves
    no trace in frames without it.
    """
    keys = [F.col(key).alias("_key"), F.col(seconds).alias("_own")]
    totals = materialize(rows.groupBy(*keys).agg(F.count(value).alias("_n"), F.sum(value).alias("_sum")))
    day = F.floor(F.col("_own") / DAY)
    own = totals.select("_key", day.alias("_day"), F.col("_own").alias("_at"), "_own", F.lit(False).alias("_start"), "_n", "_sum")
    starts = totals.select(
        "_key",
        (day - days).alias("_day"),
        (F.col("_own") - days * DAY).alias("_at"),
        "_own",
        F.lit(True).alias("_start"),
        F.lit(0).alias("_n"),
        F.lit(0.0).alias("_sum"),
    )
    whole_days = Window.partitionBy("_key").orderBy("_day").rangeBetween(1 - days, -1)
    before = own.groupBy("_key", "_day").agg(F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum")).select(
        "_key",
        "_day",
        F.lit(None).alias("_at"),
        F.lit(None).alias("_own"),
        F.lit(False).alias("_start"),
        F.sum("_n").over(whole_days).alias("_n"),
        F.sum("_sum").over(whole_days).alias("_sum"),
    )
    # The sum of the whole days stands first in time, so that only the day so far adds it up.
    in_day = Window.partitionBy("_key", "_day")
    so_far = in_day.orderBy(F.asc_nulls_first("_at"), "_start").rowsBetween(Window.unboundedPreceding, 0)
    later = in_day.orderBy(F.desc_nulls_last("_at"), F.desc("_start")).rowsBetween(Window.unboundedPreceding, 0)

    def part(column: str) -> Column:
        return F.when(F.col("_start"), F.sum(column).over(later)).otherwise(F.sum(column).over(so_far))

    parts = own.unionByName(starts).unionByName(before).select("_key", "_own", part("_n").alias("_n"), part("_sum").alias("_sum"))
    recent = parts.where("_own is not null").groupBy("_key", "_own").agg(
        F.sum("_n").alias("n_recent"), (F.sum("_sum") / F.sum("_n")).alias("mean_recent")
    )
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col(seconds) == F.col("_own"))
    return rows.join(recent, same).drop("_key", "_own")
