"""Named Parquet tables in a data folder, and the raw file readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column layout of the line tables: one row per line of a raw text file.
LINE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Column layout of the wide review table (a header CSV with quoted fields).
REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("profile_name", T.StringType()),
        T.StructField("helpful_yes", T.IntegerType()),
        T.StructField("helpful_total", T.IntegerType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("review_time", T.LongType()),
        T.StructField("summary", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)


# Key columns of each table, used to spread an under-partitioned scan.
TABLE_KEYS = {
    "rating_lines": ["file_name", "line_no"],
    "corpus_lines": ["file_name", "line_no"],
    "pickup_lines": ["file_name", "line_no"],
    "vector_lines": ["file_name", "line_no"],
    "product_reviews": ["review_id"],
    "review_files": ["file_id"],
}


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` when its scan has fewer splits than the cluster has cores.

    A table stored as a few large row groups scans as a few tasks however many
    executors there are; spreading it first lets the CPU-heavy parsing and
    tokenising run on every core.  Large inputs already scan as many splits
    and are left as they are, so this never adds a shuffle at scale.  Hashing
    by the row key keeps the layout deterministic on recomputation.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, spread over the cluster's cores if it scans narrowly."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    keys = TABLE_KEYS.get(name)
    return spread(df, keys) if keys else df


def read_text_lines(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """One row per line of plain or gzipped text files: ``file_name, line_no, line``.

    ``line_no`` numbers the lines of each file from 1 in file order; only a line
    feed ends a line.  A text
    file is read as byte-range splits (a gzipped file is a single split); each
    line belongs to exactly one split, and within a task the lines of a split
    get consecutive ``monotonically_increasing_id`` values.  So a line's
    number is the count of lines in earlier splits of its file plus its
    position in its own split.  The per-split counts are a small table (one row
    per split), summed per file with a window over that table only; no task
    ever holds a whole file.  With ``partitions``, the lines are dealt out evenly
    over so many partitions.
    """
    from pyspark.sql import Window

    from sparkwise.operators.joins import materialize

    # Stored once: splits may differ between two reads of the same files, and numbers with them.
    raw = materialize(
        spark.read.text(path, lineSep="\n").select(
            F.input_file_name().alias("file_name"),
            F.input_file_block_start().alias("_block"),
            F.monotonically_increasing_id().alias("_pos"),
            F.col("value").alias("line"),
        )
    )
    splits = raw.groupBy("file_name", "_block").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = splits.select(
        "file_name",
        "_block",
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
    )
    numbered = raw.join(offsets, ["file_name", "_block"], "inner")
    lines = numbered.select(
        "file_name",
        (F.col("_offset") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("bigint").alias("line_no"),
        "line",
    )
    return lines.repartition(partitions, "file_name", "line_no") if partitions else lines


def read_review_csv(spark: SparkSession, path: str, null_value: str = "") -> DataFrame:
    """Load wide reviews from a header CSV with quoted fields and ``""`` escapes.

    Fields may hold commas, quotes and newlines, so the reader runs in
    multi-line mode with ``"`` as both quote and escape character.
    ``ingested_at`` is read as an ISO timestamp.  ``null_value`` is the text
    that stands for a missing value (an empty field by default; files written
    by ``write_review_csv`` with a marker keep empty strings apart from nulls).
    """
    return spark.read.csv(
        path,
        schema=REVIEW_SCHEMA,
        header=True,
        quote='"',
        escape='"',
        multiLine=True,
        mode="FAILFAST",
        nullValue=null_value,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
    )


def write_review_csv(df: DataFrame, path: str, null_value: str = "") -> None:
    """Write wide reviews as a header CSV in the layout ``read_review_csv`` reads."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", null_value)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )


def read_csv_inferred(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Load a CSV and infer column types (``_c0, _c1, ...`` without a header)."""
    return spark.read.csv(path, inferSchema=True, header=header, escape='"')
