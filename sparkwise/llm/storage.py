"""Intermediate tables in the folder that every executor shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparkwise.session import work_path


def stored(rows: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``rows`` once under the shared folder, with Parquet's ``options``, and read them back.

    Later steps then neither repeat the work nor lose it with an executor.
    """
    path = work_path(rows.sparkSession, "llm", name, unique=True)
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
