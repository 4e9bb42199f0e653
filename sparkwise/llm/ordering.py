"""Row numbers and running totals over a whole table in a given order, without one task seeing it all."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwise.llm.storage import stored

# A file has fewer rows than this power of two.
FILE_ROW_BITS = 40


def numbered_documents(docs: DataFrame) -> DataFrame:
    """Each row as ``doc`` with a ``row_no`` of its own, which rises in the order of the files and their rows.

    Ids may be missing or repeated; these numbers are not.  They are read off the place
    of each row in its file, so rows that come straight from files are neither moved nor
    written again, and keep their numbers whenever they are read.  Other rows are stored first.
    """
    columns = docs.columns
    try:
        files = docs.select("_metadata.file_path")
    except AnalysisException:
        docs = stored(docs, "documents")
        files = docs.select("_metadata.file_path")
    # One row for each file.
    numbers = files.distinct().select("file_path", F.row_number().over(Window.orderBy("file_path")).alias("file_no"))
    rows = docs.select(F.struct(*columns).alias("doc"), F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    row_no = F.shiftleft(F.col("file_no").cast("long"), FILE_ROW_BITS) + F.col("row_index")
    return rows.join(F.broadcast(stored(numbers, "files")), "file_path").select(row_no.alias("row_no"), "doc")


def with_running_totals(rows: DataFrame, order: list[Column], totals: dict[str, Column]) -> DataFrame:
    """Add, for each entry of ``totals``, the sum of its expression over all earlier rows.

    The rows are dealt out by ranges of ``order``.  Each range is added up on its
    own, and the sums of the ranges (one row each) say where it starts.  Keep the
    rows narrow: they are written once.  Rows that tie in ``order`` may come in
    either order.
    """
    ranges = stored(
        rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ordered"
    )
    sums = ranges.groupBy("_range").agg(*[F.sum(v).alias(f"_{k}") for k, v in totals.items()])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        "_range", *[F.coalesce(F.sum(f"_{k}").over(before), F.lit(0)).alias(f"_{k}") for k in totals]
    )
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition: small whatever the table's size.
    return ranges.join(F.broadcast(starts), "_range").select(
        *rows.columns,
        *[
            (F.col(f"_{k}") + F.coalesce(F.sum(v).over(within), F.lit(0))).alias(k)
            for k, v in totals.items()
        ],
    )
