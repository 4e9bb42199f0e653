"""Streaming jobs over the review feed: incremental ingest and a running top-T.

Export files land in a folder as Parquet line tables (``file_name, line_no,
line``), each file whole; the file source picks them up in arrival order,
``max_files_per_trigger`` per micro-batch.

*Incremental ingest* classifies each micro-batch once and writes its valid
reviews and its rejects into batch-id folders (see ``streaming.common``).

*Running top products* keeps two tables beside the stream's offsets: the best rating of each
user and product in each micro-batch, and one row per user with the number, sum and maximum
of all ratings so far, a version per micro-batch.  A late review changes its user's mean,
and with it earlier normalised ratings, so every ranking is taken over all users anew:
``max over users u of (max_rating(u, p) - mean(u))``.  The user table tells how high a
product must reach to be ranked, and only the pairs of users who reach that are read again.
Each ranking goes to a folder of its own, so readers always find a whole one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwise.operators.joins import materialize
from sparkwise.operators.ratings import rank_top
from sparkwise.sources import ratings as S
from sparkwise.sources.tables import LINE_TABLE_SCHEMA
from sparkwise.streaming.common import batch_path, read_batches, run_until_done, start, write_batch

REVIEW_SCHEMA_DDL = (
    "file_name string, line_no long, product_id string, user_id string, rating double, ts long"
)
REJECT_SCHEMA_DDL = "file_name string, line_no long, line string, reason string"
PAIR_DDL = "user_id string, product_id string, n long, rating_sum double, max_rating double"
USER_DDL = "user_id string, n long, rating_sum double, sample long, max_rating double"
RANKING_DDL = "rank int, product_id string, max_norm_rating double"


def line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Export files arriving in ``landing_dir`` as a stream of feed lines.

    A file scans as one task or a few, so its lines are dealt out over all cores before they are parsed.
    """
    lines = (
        spark.readStream.schema(LINE_TABLE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )
    return lines.repartition(spark.sparkContext.defaultParallelism, "file_name", "line_no")


def ingest_feed_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    rejects_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
):
    """Append each arriving file's valid reviews to the review table; quarantine the rest."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = S.classify_rating_lines(batch).persist()
        try:
            write_batch(
                classified.where(F.col("reason").isNull()).select(*S.REVIEW_COLUMNS), table_dir, batch_id
            )
            write_batch(
                classified.where(F.col("reason").isNotNull()).select(*S.REJECT_COLUMNS), rejects_dir, batch_id
            )
        finally:
            classified.unpersist()

    query = start(
        line_stream(spark, landing_dir, max_files_per_trigger),
        handle,
        checkpoint_dir,
        available_now,
        name=None,
    )
    if available_now:
        run_until_done(query)
    return query


def read_review_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The review table written by ``ingest_feed_stream``."""
    return read_batches(spark, table_dir, REVIEW_SCHEMA_DDL)


def users_so_far(pairs: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """The user table after a micro-batch with these ``pairs``, from the table before it.

    ``sample`` is the hash of one product that the user gave ``max_rating``.
    """
    rows = pairs.withColumn("sample", F.xxhash64("product_id")).drop("product_id")
    if earlier is not None:
        rows = rows.unionByName(earlier)
    return rows.groupBy("user_id").agg(
        F.sum("n").alias("n"),
        F.sum("rating_sum").alias("rating_sum"),
        F.max_by("sample", "max_rating").alias("sample"),
        F.max("max_rating").alias("max_rating"),
    )


def top_of_pairs(pairs: DataFrame, users: DataFrame, t: int) -> DataFrame:
    """The top-``t`` ranking from ``max_rating`` per user and product (repeats allowed) and the user table.

    Every user's highest normalised rating belongs to the product in ``sample``.  The
    ``t``-th best of these products is a bound that each ranked product reaches, so users
    whose highest normalised rating lies below it can't change the ranking.
    """
    mean = F.col("rating_sum") / F.col("n")
    users = users.select("user_id", "sample", mean.alias("_mean"), (F.col("max_rating") - mean).alias("_highest"))
    best = users.groupBy("sample").agg(F.max("_highest").alias("_highest")).orderBy(F.desc("_highest")).limit(t)
    bound = best.agg(F.count(F.lit(1)).alias("products"), F.min("_highest").alias("least")).first()
    if bound.products == t:
        users = users.where(F.col("_highest") >= bound.least)
    per_product = (
        pairs.join(materialize(users.select("user_id", "_mean")), "user_id")
        .groupBy("product_id")
        .agg(F.max(F.col("max_rating") - F.col("_mean")).alias("max_norm_rating"))
    )
    ranked = rank_top(per_product, t, [F.desc("max_norm_rating"), F.asc("product_id")])
    return ranked.select("rank", "product_id", "max_norm_rating")


def top_products_stream(
    spark: SparkSession,
    landing_dir: str,
    result_dir: str,
    checkpoint_dir: str,
    t: int = 10,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
):
    """Keep the top-``t`` normalised products current as export files arrive."""
    reviews = S.parse_rating_lines(line_stream(spark, landing_dir, max_files_per_trigger))
    pairs_dir, users_dir = f"{checkpoint_dir.rstrip('/')}/pairs", f"{checkpoint_dir.rstrip('/')}/users"

    def handle(batch: DataFrame, batch_id: int) -> None:
        read = spark.read
        pairs = batch.groupBy("user_id", "product_id").agg(
            F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating_sum"), F.max("rating").alias("max_rating")
        )
        write_batch(pairs, pairs_dir, batch_id)
        new = read.schema(PAIR_DDL).parquet(batch_path(pairs_dir, batch_id))
        earlier = read.schema(USER_DDL).parquet(batch_path(users_dir, batch_id - 1)) if batch_id else None
        write_batch(users_so_far(new, earlier), users_dir, batch_id)
        users = read.schema(USER_DDL).parquet(batch_path(users_dir, batch_id))
        so_far = read.schema(PAIR_DDL).parquet(*[batch_path(pairs_dir, i) for i in range(batch_id + 1)])
        write_batch(top_of_pairs(so_far, users, t).coalesce(1), result_dir, batch_id)

    query = start(reviews, handle, checkpoint_dir, available_now)
    if available_now:
        run_until_done(query)
    return query


def current_top_products(spark: SparkSession, result_dir: str) -> DataFrame:
    """The ranking after the last finished batch of ``top_products_stream``."""
    rankings = spark.read.schema(f"{RANKING_DDL}, batch_id long").parquet(result_dir)
    last = rankings.agg(F.max("batch_id")).scalar()
    return rankings.where(F.col("batch_id") == last).drop("batch_id")
