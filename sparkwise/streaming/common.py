"""Shared pieces of the streaming jobs.

Every job writes with ``foreachBatch`` into folders named by the micro-batch
id (``<table>/batch_id=<n>``), replacing that folder on each attempt.  Spark
replays an interrupted micro-batch with the same id and the same input after a
restart (its offsets are in the checkpoint), so a replay rewrites the same
folder with the same rows: nothing is lost and nothing is doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def batch_path(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Replace the rows of one micro-batch in a batch-partitioned table."""
    df.write.mode("overwrite").parquet(batch_path(table_dir, batch_id))


def read_batches(spark: SparkSession, table_dir: str, schema: str | None = None) -> DataFrame:
    """All rows of a batch-partitioned table, without the ``batch_id`` column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema + ", batch_id long")
    return reader.parquet(table_dir).drop("batch_id")


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def start(
    stream: DataFrame,
    handler,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` with a ``foreachBatch`` handler and a checkpoint.

    ``available_now`` processes what has arrived and stops (a scheduled run);
    otherwise the query keeps running with the given processing-time trigger.
    """
    writer = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode(output_mode)
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
