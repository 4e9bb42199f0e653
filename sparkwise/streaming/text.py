"""Running corpus word counts over a stream of corpus lines.

The counts are Spark streaming state (a grouped count in update mode), kept
in the checkpoint; each micro-batch emits the words whose counts changed with
their new totals, written to a batch-id folder.  Counts only grow, so the
current count of a word is the largest total ever written for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwise.functions.tokens import space_tokens
from sparkwise.streaming.common import read_batches, run_until_done, start, write_batch

CORPUS_SCHEMA_DDL = "file_name string, line_no long, text string"
COUNT_DDL = "word string, n long"


def corpus_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(CORPUS_SCHEMA_DDL)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )


def word_count_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
):
    """Count space tokens of arriving corpus lines; write changed totals per batch."""
    lines = corpus_stream(spark, landing_dir, max_files_per_trigger)
    counts = lines.select(F.explode(space_tokens(F.col("text"))).alias("word")).groupBy("word").count()

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("word", F.col("count").alias("n")), output_dir, batch_id)

    query = start(counts, handle, checkpoint_dir, available_now, output_mode="update")
    if available_now:
        run_until_done(query)
    return query


def current_word_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latest total of every word written by ``word_count_stream``."""
    return read_batches(spark, output_dir, COUNT_DDL).groupBy("word").agg(F.max("n").alias("n"))
