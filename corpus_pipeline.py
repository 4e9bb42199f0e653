"""The corpus pipeline: from raw documents to batches of training sequences.

``STAGES`` lists the stages in order.  Each function takes the session, the rows
that the previous stage kept and the data folder, and returns the rows it keeps.
``run`` writes every stage's result as Parquet and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkwise.llm.length_packing import packed, sequence_texts
from sparkwise.llm.line_dedup import without_repeated_lines
from sparkwise.llm.quality_rules import keep_good
from sparkwise.llm.simhash_dedup import one_of_each
from sparkwise.llm.source_mixing import mixed_documents
from sparkwise.llm.storage import stored
from sparkwise.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that break a quality rule."""
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the lines that repeat earlier ones, exactly or nearly."""
    return without_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take from each source what its target weight asks for."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the texts into sequences and pack those of similar length into batches."""
    return packed(sequence_texts(docs))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("source mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
