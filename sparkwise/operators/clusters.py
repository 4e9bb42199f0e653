"""Cluster statistics, reproducible per-cluster sampling and silhouettes.

Points are rows ``(file_name, line_no, features, cluster)``; each file is its
own clustering, so every statistic is keyed by ``file_name`` as well.

Silhouettes use *squared* Euclidean distances.  For a point ``p`` and a set
``S_j`` of ``m_j`` points with mean ``mu_j`` and summed per-coordinate
population variance ``v_j``::

    D(p, j) = sum_{q in S_j} ||p - q||^2 = m_j * (||p - mu_j||^2 + v_j)

so the sum over a cluster needs only the cluster's moments.  The moments of all
clusters of a file are one row (``k`` entries of ``d`` numbers), written once and
joined to the file's points, which are then scored by a projection: there is no
pairwise join.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwise.functions.random import hash_uniform
from sparkwise.functions.vectors import squared_distance
from sparkwise.operators.joins import materialize

FILE = "file_name"
# Columns that identify one clustering: the file, plus k when several
# clusterings of the same file are scored together.
Group = tuple[str, ...] | list[str]
DEFAULT_GROUP: Group = (FILE,)


def cluster_sizes(points: DataFrame, group: Group = DEFAULT_GROUP) -> DataFrame:
    """Points per (file, cluster): ``file_name, cluster, n``."""
    return points.groupBy(*group, "cluster").agg(F.count(F.lit(1)).alias("n"))


def _with_uniform(points: DataFrame, seed: int) -> DataFrame:
    return points.withColumn("_u", hash_uniform(seed, F.col(FILE), F.col("line_no")))


def sample_per_cluster(
    points: DataFrame, t: float | Column, seed: int = 42, group: Group = DEFAULT_GROUP
) -> DataFrame:
    """Keep point p of cluster j when ``u(p) < min(t / n_j, 1)``.

    ``u`` is the seeded hash uniform of ``(file_name, line_no)``, so the sample
    does not depend on partitioning.  ``t`` may be a column (a per-file
    target).  Returns the input columns plus ``_u``.
    """
    target = t if isinstance(t, Column) else F.lit(float(t))
    sizes = materialize(cluster_sizes(points, group))
    joined = _with_uniform(points, seed).join(sizes, [*group, "cluster"])
    keep = F.col("_u") < F.least(target / F.col("n"), F.lit(1.0))
    return joined.where(keep).drop("n")


def per_file_cap(points: DataFrame, m: int) -> DataFrame:
    """Per file: ``k`` distinct clusters and ``t = m // k``; ``k > m`` is an error."""
    return (
        points.groupBy(FILE)
        .agg(F.count_distinct("cluster").alias("_k"))
        .withColumn(
            "_t",
            F.when(
                F.col("_k") > F.lit(m),
                F.raise_error(F.lit(f"more clusters than the sample budget {m}")),
            ).otherwise(F.floor(F.lit(m) / F.col("_k")).cast("int")),
        )
        .select(FILE, "_t")
    )


def sample_per_cluster_capped(
    points: DataFrame, m: int, seed: int = 42, t: int | Column | None = None, group: Group = DEFAULT_GROUP
) -> DataFrame:
    """Poisson sample with ``t = m // k`` per file, cut to the ``t`` smallest ``(u, line_no)``.

    With ``t`` given (a number or a column) it is used instead.  The cut ranks
    only the sampled points, whose expected count per cluster is at most ``t``.
    """
    if t is None:
        staged = points.join(materialize(per_file_cap(points, m)), FILE)
    else:
        staged = points.withColumn("_t", t if isinstance(t, Column) else F.lit(int(t)))
    target = F.col("_t")
    sampled = sample_per_cluster(staged, target, seed, group)
    w = Window.partitionBy(*group, "cluster").orderBy("_u", "line_no")
    return sampled.withColumn("_rank", F.row_number().over(w)).where(
        F.col("_rank") <= F.col("_t")
    ).drop("_rank", "_t")


def cluster_moments(points: DataFrame, group: Group = DEFAULT_GROUP) -> DataFrame:
    """Per (file, cluster): ``m`` points, mean vector ``mu`` and summed population variance ``v``."""
    summary = Summarizer.metrics("count", "mean", "variance")
    stats = points.groupBy(*group, "cluster").agg(
        summary.summary(array_to_vector(F.col("features"))).alias("_s")
    )
    m = F.col("_s.count")
    return stats.select(
        *group,
        "cluster",
        m.alias("m"),
        vector_to_array(F.col("_s.mean")).alias("mu"),
        (
            F.aggregate(vector_to_array(F.col("_s.variance")), F.lit(0.0), lambda acc, x: acc + x)
            * (m - F.lit(1))
            / m
        ).alias("v"),
    )


def cluster_rows(
    sizes: DataFrame, sample: DataFrame, t: float | Column | None, group: Group = DEFAULT_GROUP
) -> DataFrame:
    """One row per cluster with points: ``n``, sample moments ``m, mu, v`` and ``w``."""
    moments = cluster_moments(sample, group)
    if t is None:
        w = F.lit(None).cast("double")
    else:
        w = F.least(t.cast("double") if isinstance(t, Column) else F.lit(float(t)), F.col("n").cast("double"))
    return sizes.join(moments, [*group, "cluster"], "left").select(
        *group,
        "cluster",
        F.col("n"),
        F.coalesce(F.col("m"), F.lit(0)).cast("bigint").alias("m"),
        "mu",
        F.coalesce(F.col("v"), F.lit(0.0)).alias("v"),
        w.alias("w"),
    )


def attach_clusters(
    points: DataFrame,
    sizes: DataFrame,
    sample: DataFrame,
    t: float | Column | None,
    group: Group = DEFAULT_GROUP,
) -> DataFrame:
    """Give every point ``_clusters``: all clusters of its group with ``(cluster, n, m, mu, v, w)``.

    ``sizes`` lists every cluster with points (``n``); ``sample`` supplies the
    moments (an unsampled cluster has ``m = 0``); ``w`` is the expected sample
    size ``min(t, n)`` when ``t`` is given (a number or a column of ``sizes``),
    else null.
    """
    rows = cluster_rows(sizes, sample, t, group)
    per_file = rows.groupBy(*group).agg(
        F.sort_array(F.collect_list(F.struct("cluster", "n", "m", "mu", "v", "w"))).alias("_clusters")
    )
    return points.join(materialize(per_file), list(group))


def _distance_sum(e: Column) -> Column:
    """``D(p, j)`` from the moments entry ``e``; 0 for an unsampled cluster."""
    return F.when(
        e["m"] > 0, e["m"].cast("double") * (squared_distance(F.col("features"), e["mu"]) + e["v"])
    ).otherwise(F.lit(0.0))


def cluster_distance_sums(points: DataFrame, sample: DataFrame) -> DataFrame:
    """``D(p, j)`` for every point and every cluster of its file (0 when unsampled)."""
    scored = attach_clusters(points, cluster_sizes(points), sample, None).select(
        FILE,
        "line_no",
        "cluster",
        F.explode(
            F.transform(
                F.col("_clusters"),
                lambda e: F.struct(e["cluster"].alias("to_cluster"), _distance_sum(e).alias("sum_sqdist")),
            )
        ).alias("_e"),
    )
    return scored.select(FILE, "line_no", "cluster", "_e.to_cluster", "_e.sum_sqdist")


def _silhouette(a: Column, b: Column) -> Column:
    """``s = (b - a) / max(a, b)``, 0 when ``a = b``, null when either is null."""
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when(a == b, F.lit(0.0))
        .otherwise((b - a) / F.greatest(a, b))
    )


def silhouette_points(
    points: DataFrame,
    sample: DataFrame,
    t: float | Column | None = None,
    denominator: str = "expected",
    group: Group = DEFAULT_GROUP,
) -> DataFrame:
    """Per point ``a, b, s`` against the per-cluster sample.

    ``denominator``:

    * ``expected`` - ``w_j = min(t, n_j)``; an unsampled cluster has ``D = 0``
      and still counts as a neighbour.
    * ``realized`` - ``w_j = m_j``; unsampled clusters are not neighbours and
      their own points get null ``a`` and ``s``.
    * ``whole`` - the sample is the whole point set: ``w_j = n_j = m_j``.

    ``b`` (and ``s``) is null when the file has no eligible other cluster.
    """
    if denominator == "expected" and t is None:
        raise ValueError("expected-size denominators need t")
    sizes = cluster_sizes(points, group)
    if isinstance(t, Column):
        # a per-clustering target, written over the group columns (such as M // k)
        sizes = sizes.withColumn("_t", t)
        t = F.col("_t")
    w_target = t if denominator == "expected" else None

    def ratio(e: Column) -> Column:
        if denominator == "expected":
            return _distance_sum(e) / e["w"]
        return F.when(e["m"] > 0, _distance_sum(e) / e["m"].cast("double"))

    entries = F.transform(
        F.col("_clusters"),
        lambda e: F.struct(e["cluster"].alias("c"), ratio(e).alias("r")),
    )
    own = F.filter(F.col("_entries"), lambda e: e["c"] == F.col("cluster"))
    others = F.filter(
        F.col("_entries"), lambda e: (e["c"] != F.col("cluster")) & e["r"].isNotNull()
    )
    scored = (
        attach_clusters(points, sizes, sample, w_target, group)
        .withColumn("_entries", entries)
        .withColumn("a", F.get(own, 0)["r"])
        .withColumn("b", F.array_min(F.transform(others, lambda e: e["r"])))
    )
    return scored.select(
        *group, "line_no", "cluster", "a", "b", _silhouette(F.col("a"), F.col("b")).alias("s")
    )


def mean_silhouette(scores: DataFrame, group: Group = DEFAULT_GROUP) -> DataFrame:
    """Per file: ``n_points`` and the mean of the non-null ``s``."""
    return scores.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_points"), F.avg("s").alias("silhouette")
    )


def silhouette_exact(points: DataFrame) -> DataFrame:
    """Exact mean silhouette per file with whole-cluster denominators."""
    return mean_silhouette(silhouette_points(points, points, denominator="whole"))


def silhouette_by_cluster(points: DataFrame, sample: DataFrame, t: float) -> DataFrame:
    """Per (file, cluster): points, sampled points and mean approximate silhouette."""
    scores = silhouette_points(points, sample, t).groupBy(FILE, "cluster").agg(
        F.count(F.lit(1)).alias("n"), F.avg("s").alias("mean_s")
    )
    sampled = sample.groupBy(FILE, "cluster").agg(F.count(F.lit(1)).alias("n_sampled"))
    return scores.join(sampled, [FILE, "cluster"], "left").select(
        FILE, "cluster", "n", F.coalesce("n_sampled", F.lit(0)).cast("bigint").alias("n_sampled"), "mean_s"
    )


def cluster_centroids(points: DataFrame) -> DataFrame:
    """Per (file, cluster): ``n``, per-coordinate mean and within-cluster sum of squares."""
    moments = cluster_moments(points)
    return moments.select(
        FILE,
        "cluster",
        F.col("m").alias("n"),
        F.col("mu").alias("centroid"),
        (F.col("v") * F.col("m")).alias("sse"),
    )


def duplicate_point_counts(points: DataFrame) -> DataFrame:
    """Per file: points, distinct coordinate arrays and the largest repeat count."""
    per_coords = points.groupBy(FILE, "features").agg(F.count(F.lit(1)).alias("_n"))
    return per_coords.groupBy(FILE).agg(
        F.sum("_n").cast("bigint").alias("n_points"),
        F.count(F.lit(1)).alias("n_distinct_coordinates"),
        F.max("_n").cast("bigint").alias("n_max_repeat"),
    )


def coordinate_profile(points: DataFrame) -> DataFrame:
    """Per file: valid points, dimension and per-coordinate min, max and mean."""
    summary = Summarizer.metrics("count", "min", "max", "mean")
    stats = points.groupBy(FILE).agg(
        summary.summary(array_to_vector(F.col("features"))).alias("_s"),
        F.max(F.size("features")).cast("int").alias("dim"),
    )
    return stats.select(
        FILE,
        F.col("_s.count").alias("n_points"),
        "dim",
        vector_to_array(F.col("_s.min")).alias("min_coord"),
        vector_to_array(F.col("_s.max")).alias("max_coord"),
        vector_to_array(F.col("_s.mean")).alias("mean_coord"),
    )
