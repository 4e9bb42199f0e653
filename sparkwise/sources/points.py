"""Point files: labeled ``x1,...,xd,cluster`` lines and space-separated vectors.

Both loaders accept any dimension.  A file's dimension is the coordinate count
most common among its well-formed lines (ties to the smaller count); well-formed
lines of another width are rejected with reason ``dimension``, other bad lines
with reason ``malformed``.  Parsed points plus rejects hold each line once.

The per-file dimensions are a summary with one row per file, written once and
joined to the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwise.functions.parsing import rtrim_field, to_finite_double, to_label, trim_field
from sparkwise.operators.joins import materialize

REJECT_MALFORMED = "malformed"
REJECT_DIMENSION = "dimension"

LABELED_COLUMNS = ["file_name", "line_no", "features", "cluster"]
VECTOR_COLUMNS = ["file_name", "line_no", "features"]
REJECT_COLUMNS = ["file_name", "line_no", "line", "reason"]


def _coordinates(texts):
    """Parse an array of coordinate texts; null when any is not a finite decimal."""
    values = F.transform(texts, to_finite_double)
    return F.when(F.forall(values, lambda v: v.isNotNull()), values)


def _with_file_dimension(classified: DataFrame) -> DataFrame:
    """Add ``dim``: the most common width among the file's well-formed lines."""
    widths = (
        classified.where(F.col("_ok"))
        .groupBy("file_name", "_width")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    dims = widths.groupBy("file_name").agg(
        F.max_by("_width", F.struct(F.col("_lines"), -F.col("_width"))).alias("dim")
    )
    return classified.join(materialize(dims), "file_name", "left")


def _finish(classified: DataFrame) -> DataFrame:
    reason = F.when(~F.col("_ok"), F.lit(REJECT_MALFORMED)).when(
        F.col("_width") != F.col("dim"), F.lit(REJECT_DIMENSION)
    )
    return classified.withColumn("reason", reason)


def classify_labeled_points(lines: DataFrame) -> DataFrame:
    """Label every line of a labeled point table with its parse and its reject reason."""
    fields = F.transform(F.split(F.col("line"), ",", -1), trim_field)
    n = F.size(fields)
    staged = lines.withColumn("_fields", fields)
    coords = _coordinates(F.slice(F.col("_fields"), 1, F.greatest(n - 1, F.lit(0))))
    staged = (
        staged.withColumn("features", coords)
        .withColumn("cluster", to_label(F.element_at(F.col("_fields"), -1)))
        .withColumn(
            "_ok",
            (F.size("_fields") >= 2)
            & F.col("features").isNotNull()
            & F.col("cluster").isNotNull(),
        )
        .withColumn("_width", F.size("_fields") - 1)
        .drop("_fields")
    )
    return _finish(_with_file_dimension(staged))


def parse_labeled_points(lines: DataFrame) -> DataFrame:
    """Typed labeled points: ``file_name, line_no, features, cluster``."""
    return (
        classify_labeled_points(lines).where(F.col("reason").isNull()).select(*LABELED_COLUMNS)
    )


def labeled_point_rejects(lines: DataFrame) -> DataFrame:
    """Labeled point lines that do not parse, unchanged, with the reason."""
    return (
        classify_labeled_points(lines).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    )


def classify_vector_lines(lines: DataFrame) -> DataFrame:
    """Label every line of an unlabeled point table with its parse and reject reason."""
    fields = F.split(rtrim_field(F.col("line")), " ", -1)
    staged = (
        lines.withColumn("_fields", fields)
        .withColumn("features", _coordinates(F.col("_fields")))
        .withColumn("_ok", F.col("features").isNotNull())
        .withColumn("_width", F.size("_fields"))
        .drop("_fields")
    )
    return _finish(_with_file_dimension(staged))


def parse_vector_lines(lines: DataFrame) -> DataFrame:
    """Typed unlabeled points: ``file_name, line_no, features``."""
    return classify_vector_lines(lines).where(F.col("reason").isNull()).select(*VECTOR_COLUMNS)


def vector_line_rejects(lines: DataFrame) -> DataFrame:
    """Unlabeled point lines that do not parse, unchanged, with the reason."""
    return classify_vector_lines(lines).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
