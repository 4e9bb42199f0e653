"""The narrow review feed: ``ProductId,UserId,Rating,Timestamp`` lines.

A line is split at every comma and each field trimmed of spaces, tabs and
carriage returns.  It is valid when it has at least four fields, non-empty
product and user ids, a finite decimal rating and a 64-bit integer timestamp;
fields after the fourth are ignored.  Lines failing a check are quarantined
with the first failing check as the reason, so parsed rows and rejects together
hold each input line exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwise.functions.parsing import to_finite_double, to_long, trim_field

REJECT_TOO_FEW_FIELDS = "too_few_fields"
REJECT_EMPTY_ID = "empty_id"
REJECT_BAD_RATING = "bad_rating"
REJECT_BAD_TS = "bad_ts"

REVIEW_COLUMNS = ["file_name", "line_no", "product_id", "user_id", "rating", "ts"]
REJECT_COLUMNS = ["file_name", "line_no", "line", "reason"]


def classify_rating_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add typed review columns and a ``reason`` (null for valid lines)."""
    with_fields = lines.withColumn(
        "_fields", F.transform(F.split(F.col(line_col), ",", -1), trim_field)
    )
    fields = F.col("_fields")
    typed = (
        with_fields.withColumn("product_id", F.get(fields, 0))
        .withColumn("user_id", F.get(fields, 1))
        .withColumn("rating", to_finite_double(F.get(fields, 2)))
        .withColumn("ts", to_long(F.get(fields, 3)))
    )
    reason = (
        F.when(F.size(fields) < 4, F.lit(REJECT_TOO_FEW_FIELDS))
        .when((F.col("product_id") == "") | (F.col("user_id") == ""), F.lit(REJECT_EMPTY_ID))
        .when(F.col("rating").isNull(), F.lit(REJECT_BAD_RATING))
        .when(F.col("ts").isNull(), F.lit(REJECT_BAD_TS))
    )
    return typed.withColumn("reason", reason).drop("_fields")


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Typed reviews, one per valid line, repeats included."""
    return classify_rating_lines(lines).where(F.col("reason").isNull()).select(*REVIEW_COLUMNS)


def rating_line_rejects(lines: DataFrame) -> DataFrame:
    """The lines that fail the review schema, unchanged, with the failing check."""
    return classify_rating_lines(lines).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
