"""Daily review counts per product from the stream of wide reviews.

A review counts for its product and review day (UTC date of ``review_time``)
only if it reaches the store before the end of that day plus three days
(``ingested_at < review_date + 4 days``); later rows are dropped and written
to a late-rows table so they can be counted.  The rule is applied per row, so
the result does not depend on how the stream is cut into micro-batches.

State stays bounded: the watermark is on the review day with a four-day
delay.  Every row that passes the lateness rule has a review day after the
watermark (reviews are stored after they are written, so the newest review day
seen is never ahead of the current ingest time), so the watermark never drops
a counted row; it only lets Spark forget days that can no longer change.
Redeliveries repeat a row exactly and are removed with
``dropDuplicatesWithinWatermark`` on ``review_id``.  Counts are emitted in
update mode with their new totals into batch-id folders; a day's count is the
largest total written for it.  A second query writes each day once, when the
watermark has passed it and its count can no longer change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwise.sources.tables import REVIEW_SCHEMA
from sparkwise.streaming.common import read_batches, run_until_done, start, write_batch

DAY_SECONDS = 86400
ALLOWED_DAYS_AFTER = 3
COUNT_DDL = "product_id string, review_date date, n_reviews long"


def review_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(REVIEW_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )


def with_review_day(reviews: DataFrame) -> DataFrame:
    """Add ``review_date``, its midnight ``review_day_ts`` and the ``is_late`` flag."""
    day_number = F.floor(F.col("review_time") / F.lit(DAY_SECONDS))
    deadline = (day_number + F.lit(ALLOWED_DAYS_AFTER + 1)) * F.lit(DAY_SECONDS)
    return (
        reviews.where(F.col("review_time") != 0)
        .withColumn("review_date", F.date_from_unix_date(day_number.cast("int")))
        .withColumn("review_day_ts", F.timestamp_seconds(day_number * F.lit(DAY_SECONDS)))
        .withColumn("is_late", F.unix_seconds(F.col("ingested_at")) >= deadline)
    )


def daily_review_counts_stream(
    spark: SparkSession,
    landing_dir: str,
    counts_dir: str,
    late_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
    finished_dir: str | None = None,
):
    """Run the counting query and the late-rows query over the same landing folder.

    With ``finished_dir``, finished days are written there too, each once.
    """
    staged = with_review_day(review_stream(spark, landing_dir, max_files_per_trigger))
    on_time = (
        staged.where(~F.col("is_late"))
        .withWatermark("review_day_ts", f"{ALLOWED_DAYS_AFTER + 1} days")
        .dropDuplicatesWithinWatermark(["review_id"])
    )
    counts = on_time.groupBy("product_id", "review_day_ts", "review_date").agg(
        F.count(F.lit(1)).alias("n_reviews")
    )

    def handle_counts(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("product_id", "review_date", "n_reviews"), counts_dir, batch_id)

    def handle_late(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.drop("is_late", "review_day_ts"), late_dir, batch_id)

    cp = checkpoint_dir.rstrip("/")
    count_query = start(counts, handle_counts, f"{cp}/counts", available_now, output_mode="update")
    late_query = start(staged.where(F.col("is_late")), handle_late, f"{cp}/late", available_now)
    queries = [count_query, late_query]
    if finished_dir is not None:

        def handle_finished(batch: DataFrame, batch_id: int) -> None:
            write_batch(batch.select("product_id", "review_date", "n_reviews"), finished_dir, batch_id)

        queries.append(start(counts, handle_finished, f"{cp}/finished", available_now))
    if available_now:
        for query in queries:
            run_until_done(query)
    return tuple(queries)


def finished_daily_counts(spark: SparkSession, finished_dir: str) -> DataFrame:
    """The counts of all days that can no longer change."""
    return read_batches(spark, finished_dir, COUNT_DDL)


def current_daily_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """The latest count of every (product, review day)."""
    return read_batches(spark, counts_dir, COUNT_DDL).groupBy("product_id", "review_date").agg(
        F.max("n_reviews").alias("n_reviews")
    )


def late_row_count(spark: SparkSession, late_dir: str) -> int:
    """Rows dropped as late so far."""
    try:
        return spark.read.parquet(late_dir).count()
    except Exception as exc:  # no late rows written yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return 0
        raise
