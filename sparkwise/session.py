"""Session construction and the shared working folder.

Jobs that cut lineage (``DataFrame.checkpoint``) or write tables need a folder
that every executor can reach.  On a cluster that folder is named by
``spark.checkpoint.dir``; this module reads it from the running session and
only invents a local one when the session runs in local mode and nothing is
configured (tests, notebooks on a laptop).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    app_name: str = "sparkwise",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE stays on so that shuffle partition counts follow the data and skewed
    join partitions are split at run time; the session time zone is pinned to
    UTC so that any timestamp rendering is reproducible.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-shared working folder, configuring one only in local mode.

    The folder is ``spark.checkpoint.dir`` when the session names it.  A local
    session without it gets a fresh folder under the system temp directory,
    which is then also registered as the RDD checkpoint folder.  A cluster
    session without it is a configuration error: a machine-local folder would
    not be visible to the executors.
    """
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            base = current
    if not base:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
            )
        base = tempfile.mkdtemp(prefix="sparkwise-")
        spark.conf.set(CHECKPOINT_CONF, base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def work_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path under the shared folder; ``unique`` appends a fresh run id."""
    pieces = [shared_dir(spark), "sparkwise", *parts]
    if unique:
        pieces.append(uuid.uuid4().hex[:12])
    return "/".join(p.strip("/") if i else p.rstrip("/") for i, p in enumerate(pieces))
