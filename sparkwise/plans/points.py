"""Clustering-evaluation jobs over labeled point files (table ``pickup_lines``)
and profiles of unlabeled point files (table ``vector_lines``).

Every labeled file is its own clustering; statistics are per file.  Samples are
reproducible: a point's uniform is a hash of the seed, its file name and line
number, so any engine and any partitioning draw the same sample.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwise.operators import clusters as C
from sparkwise.operators.hotspots import find_hotspots
from sparkwise.operators.joins import materialize
from sparkwise.plans.common import output_path, report
from sparkwise.sources import points as S
from sparkwise.sources.tables import read_table

LABELED = "pickup_lines"
VECTORS = "vector_lines"
SAMPLE_T = 100
SAMPLE_M = 500
SEED = 42
HOTSPOT_RADIUS = 0.00305
HOTSPOT_MINIMUM = 10
SWEEP_TS = (25, 50, 100, 200, 400)


def _labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.parse_labeled_points(read_table(spark, data_dir, LABELED))


def parse_labeled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed labeled points of every file."""
    return _labeled(spark, data_dir)


def labeled_point_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labeled point lines set aside as malformed or of the wrong dimension."""
    return S.labeled_point_rejects(read_table(spark, data_dir, LABELED))


def parse_vector_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed unlabeled points of every file."""
    return S.parse_vector_lines(read_table(spark, data_dir, VECTORS))


def vector_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabeled point lines set aside as malformed or of the wrong dimension."""
    return S.vector_line_rejects(read_table(spark, data_dir, VECTORS))


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per cluster of each labeled file."""
    return C.cluster_sizes(_labeled(spark, data_dir))


def _stored_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed points, parsed and written once for the several passes over them."""
    return materialize(_labeled(spark, data_dir))


def _sample(points: DataFrame, t: int, seed: int) -> DataFrame:
    return C.sample_per_cluster(points, t, seed).select(*S.LABELED_COLUMNS)


def sample_per_cluster(spark: SparkSession, data_dir: str, t: int = SAMPLE_T, seed: int = SEED) -> DataFrame:
    """Reproducible Poisson sample with inclusion probability ``min(t / n_j, 1)``."""
    return _sample(_stored_labeled(spark, data_dir), t, seed)


def sample_per_cluster_capped(
    spark: SparkSession, data_dir: str, m: int = SAMPLE_M, seed: int = SEED
) -> DataFrame:
    """Per-cluster sample of expected size ``m // k``, cut to at most ``m // k`` points."""
    return C.sample_per_cluster_capped(_stored_labeled(spark, data_dir), m, seed).select(*S.LABELED_COLUMNS)


def cluster_distance_sums(spark: SparkSession, data_dir: str, t: int = SAMPLE_T, seed: int = SEED) -> DataFrame:
    """Sum of squared distances from every point to every cluster's sampled points."""
    points = _stored_labeled(spark, data_dir)
    return C.cluster_distance_sums(points, _sample(points, t, seed))


def silhouette_points(spark: SparkSession, data_dir: str, t: int = SAMPLE_T, seed: int = SEED) -> DataFrame:
    """Approximate a, b and s of every point (expected sample sizes as denominators)."""
    points = _stored_labeled(spark, data_dir)
    return C.silhouette_points(points, _sample(points, t, seed), t, "expected")


def silhouette_approx(spark: SparkSession, data_dir: str, t: int = SAMPLE_T, seed: int = SEED) -> DataFrame:
    """Approximate mean silhouette of each labeled file."""
    points = _stored_labeled(spark, data_dir)
    return C.mean_silhouette(C.silhouette_points(points, _sample(points, t, seed), t, "expected"))


def silhouette_approx_realized(
    spark: SparkSession, data_dir: str, t: int = SAMPLE_T, seed: int = SEED
) -> DataFrame:
    """Approximate mean silhouette with realized sample sizes as denominators."""
    points = _stored_labeled(spark, data_dir)
    return C.mean_silhouette(C.silhouette_points(points, _sample(points, t, seed), None, "realized"))


def silhouette_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mean silhouette of each labeled file over all its points."""
    return C.silhouette_exact(_stored_labeled(spark, data_dir))


def silhouette_by_cluster(spark: SparkSession, data_dir: str, t: int = SAMPLE_T, seed: int = SEED) -> DataFrame:
    """Mean approximate silhouette of each cluster."""
    points = _stored_labeled(spark, data_dir)
    return C.silhouette_by_cluster(points, _sample(points, t, seed), t)


def cluster_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centroid, size and within-cluster sum of squares of each cluster."""
    return C.cluster_centroids(_labeled(spark, data_dir))


def duplicate_point_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many points of each labeled file share coordinates."""
    return C.duplicate_point_counts(_labeled(spark, data_dir))


def pickup_hotspots(
    spark: SparkSession, data_dir: str, radius: float = HOTSPOT_RADIUS, minimum: int = HOTSPOT_MINIMUM
) -> DataFrame:
    """Places where the points of each labeled file crowd together; their given clusters play no part."""
    return find_hotspots(_stored_labeled(spark, data_dir), radius, minimum)


def point_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unlabeled file: lines, valid points, dimension and coordinate ranges."""
    lines = read_table(spark, data_dir, VECTORS)
    counts = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))
    profile = C.coordinate_profile(S.parse_vector_lines(lines))
    return counts.join(profile, "file_name", "left").select(
        "file_name",
        "n_lines",
        F.coalesce(F.col("n_points"), F.lit(0)).cast("bigint").alias("n_points"),
        "dim",
        "min_coord",
        "max_coord",
        "mean_coord",
    )


def run_silhouette_report(
    spark: SparkSession,
    lines_path: str,
    t: int = SAMPLE_T,
    seed: int = SEED,
    rejects_path: str | None = None,
) -> tuple[DataFrame, dict]:
    """The clustering-evaluation job end to end.

    Parses the labeled point lines at ``lines_path`` (a Parquet line table),
    writes the lines it sets aside, with their reasons, to ``rejects_path``
    when given, draws one per-cluster sample, and reports per file the
    approximate silhouette of all points beside the exact silhouette of the
    sample as a point set of its own.  The text is parsed once; points and sample are
    written for the two scores, and each score is timed.
    """
    kept_line = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    classified = S.classify_labeled_points(spark.read.parquet(lines_path))
    classified = materialize(classified.select(*S.LABELED_COLUMNS, kept_line, "reason"))
    if rejects_path is not None:
        rejects = classified.where("reason is not null").select(*S.REJECT_COLUMNS)
        rejects.write.mode("overwrite").parquet(rejects_path)
    points = classified.where("reason is null").select(*S.LABELED_COLUMNS)
    sample = materialize(_sample(points, t, seed))
    started = time.perf_counter()
    approx = C.mean_silhouette(C.silhouette_points(points, sample, t, "expected"))
    left = materialize(approx.select("file_name", "n_points", F.col("silhouette").alias("approx_full")))
    approx_seconds = time.perf_counter() - started
    started = time.perf_counter()
    exact = C.silhouette_exact(sample).select(
        "file_name", F.col("n_points").alias("n_sample"), F.col("silhouette").alias("exact_sample")
    )
    right = materialize(exact)
    exact_seconds = time.perf_counter() - started
    figures = report(
        "silhouette_report",
        approx_seconds=round(approx_seconds, 3),
        exact_seconds=round(exact_seconds, 3),
    )
    result = left.join(right, "file_name", "left").select(
        "file_name",
        "n_points",
        F.coalesce(F.col("n_sample"), F.lit(0)).cast("bigint").alias("n_sample"),
        "approx_full",
        "exact_sample",
    )
    return result, figures


def silhouette_report(spark: SparkSession, data_dir: str, t: int = SAMPLE_T, seed: int = SEED) -> DataFrame:
    """The clustering-evaluation job over ``<data_dir>/pickup_lines.parquet``."""
    result, _ = run_silhouette_report(
        spark,
        f"{data_dir.rstrip('/')}/{LABELED}.parquet",
        t,
        seed,
        output_path(spark, data_dir, "silhouette_report", "rejects"),
    )
    return result


def run_silhouette_sweep(points: DataFrame, ts: Sequence[int], seed: int = SEED) -> tuple[DataFrame, dict]:
    """Approximate silhouettes of every file for several sample sizes, beside the exact one.

    Returns rows ``file_name, t, n_points, n_sample, approx_silhouette,
    exact_silhouette`` and the seconds that each score took.
    """
    seconds = {}

    def timed(name: str, rows: DataFrame) -> DataFrame:
        started = time.perf_counter()
        rows = materialize(rows)
        seconds[name] = round(time.perf_counter() - started, 3)
        return rows

    exact = timed("exact", C.silhouette_exact(points)).select("file_name", F.col("silhouette").alias("exact_silhouette"))
    approx = []
    for t in ts:
        sample = materialize(_sample(points, t, seed))
        scores = timed(f"t={t}", C.mean_silhouette(C.silhouette_points(points, sample, t, "expected")))
        sampled = sample.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_sample"))
        approx.append(scores.join(sampled, "file_name", "left").withColumn("t", F.lit(t)))
    result = reduce(DataFrame.unionByName, approx).join(exact, "file_name").select(
        "file_name",
        "t",
        "n_points",
        F.coalesce("n_sample", F.lit(0)).cast("bigint").alias("n_sample"),
        F.col("silhouette").alias("approx_silhouette"),
        "exact_silhouette",
    )
    return result, report("silhouette_sweep_report", seconds=seconds)


def silhouette_sweep_report(
    spark: SparkSession, data_dir: str, ts: Sequence[int] = SWEEP_TS, seed: int = SEED
) -> DataFrame:
    """How near the approximate silhouette comes to the exact one at each sample size."""
    result, _ = run_silhouette_sweep(_stored_labeled(spark, data_dir), ts, seed)
    return result


# DuckDB statements that state the same results over views named after the
# tables.  Silhouettes are stated pairwise (every point against every sampled
# point), independently of the moments identity the Spark jobs use.

_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

_LABELED_SQL = r"""
WITH split AS (
  SELECT file_name, line_no, line,
         list_transform(string_split(line, ','), lambda x: trim(x, ' ' || chr(9) || chr(13))) AS fs
  FROM pickup_lines
), typed AS (
  SELECT file_name, line_no, line, len(fs) - 1 AS width,
         list_transform(fs[1:len(fs) - 1],
           lambda x: CASE WHEN regexp_full_match(x, '__DECIMAL__') THEN TRY_CAST(x AS DOUBLE) END) AS features,
         CASE WHEN regexp_full_match(fs[len(fs)], '[0-9]+') THEN TRY_CAST(fs[len(fs)] AS INTEGER) END AS cluster
  FROM split
), wf AS (
  SELECT *, (width >= 1 AND cluster IS NOT NULL
             AND list_bool_and(list_transform(features, lambda v: coalesce(isfinite(v), false)))) AS ok
  FROM typed
), dims AS (
  SELECT file_name, width AS dim FROM (
    SELECT file_name, width, row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, width) AS r
    FROM wf WHERE ok GROUP BY file_name, width) WHERE r = 1
), classified AS (
  SELECT wf.*, CASE WHEN NOT ok THEN 'malformed' WHEN width <> dim THEN 'dimension' END AS reason
  FROM wf LEFT JOIN dims USING (file_name)
), points AS (
  SELECT file_name, line_no, features, cluster FROM classified WHERE reason IS NULL
), sizes AS (
  SELECT file_name, cluster, count(*) AS n FROM points GROUP BY ALL
), uniform AS (
  SELECT p.*, s.n, ('0x' || substr(md5('42:' || p.file_name || ':' || p.line_no), 1, 8))::BIGINT / 4294967296.0 AS u
  FROM points p JOIN sizes s USING (file_name, cluster)
), sample AS (
  SELECT file_name, line_no, features, cluster FROM uniform WHERE u < least(100.0 / n, 1.0)
)
""".replace("__DECIMAL__", _DECIMAL)

_SQDIST = "list_sum(list_transform(list_zip(p.features, q.features), lambda z: (z[1] - z[2]) * (z[1] - z[2])))"

_APPROX_SQL = _LABELED_SQL + f"""
, dsum AS (
  SELECT p.file_name, p.line_no, p.cluster, s.cluster AS to_cluster,
         coalesce(sum({_SQDIST}) FILTER (WHERE q.line_no IS NOT NULL), 0.0) AS sum_sqdist
  FROM points p JOIN sizes s ON s.file_name = p.file_name
  LEFT JOIN sample q ON q.file_name = p.file_name AND q.cluster = s.cluster
  GROUP BY ALL
), ratios AS (
  SELECT d.*, d.sum_sqdist / least(100.0, s.n) AS r
  FROM dsum d JOIN sizes s ON s.file_name = d.file_name AND s.cluster = d.to_cluster
), ab AS (
  SELECT file_name, line_no, cluster,
         max(r) FILTER (WHERE to_cluster = cluster) AS a,
         min(r) FILTER (WHERE to_cluster <> cluster) AS b
  FROM ratios GROUP BY ALL
), scores AS (
  SELECT *, CASE WHEN b IS NULL THEN NULL WHEN a = b THEN 0.0 ELSE (b - a) / greatest(a, b) END AS s
  FROM ab
)
"""

PARSE_LABELED_POINTS_SQL = _LABELED_SQL + "SELECT * FROM points"
LABELED_POINT_REJECTS_SQL = (
    _LABELED_SQL + "SELECT file_name, line_no, line, reason FROM classified WHERE reason IS NOT NULL"
)
CLUSTER_SIZES_SQL = _LABELED_SQL + "SELECT * FROM sizes"
SAMPLE_PER_CLUSTER_SQL = _LABELED_SQL + "SELECT * FROM sample"
SAMPLE_PER_CLUSTER_CAPPED_SQL = _LABELED_SQL + """
, caps AS (SELECT file_name, 500 // count(DISTINCT cluster) AS t FROM points GROUP BY file_name)
SELECT file_name, line_no, features, cluster FROM (
  SELECT u.*, row_number() OVER (PARTITION BY u.file_name, u.cluster ORDER BY u.u, u.line_no) AS rk, c.t
  FROM uniform u JOIN caps c USING (file_name)
  WHERE u.u < least(c.t / u.n, 1.0)
) WHERE rk <= t
"""
CLUSTER_DISTANCE_SUMS_SQL = _APPROX_SQL + "SELECT * FROM dsum"
SILHOUETTE_POINTS_SQL = _APPROX_SQL + "SELECT file_name, line_no, cluster, a, b, s FROM scores"
SILHOUETTE_APPROX_SQL = _APPROX_SQL + """
SELECT file_name, count(*) AS n_points, avg(s) AS silhouette FROM scores GROUP BY file_name
"""
SILHOUETTE_BY_CLUSTER_SQL = _APPROX_SQL + """
SELECT s.file_name, s.cluster, count(*) AS n,
       (SELECT count(*) FROM sample q WHERE q.file_name = s.file_name AND q.cluster = s.cluster) AS n_sampled,
       avg(s) AS mean_s
FROM scores s GROUP BY ALL
"""
SILHOUETTE_APPROX_REALIZED_SQL = _APPROX_SQL + """
, m AS (SELECT file_name, cluster, count(*) AS m FROM sample GROUP BY ALL)
, rr AS (
  SELECT d.*, d.sum_sqdist / m.m AS r FROM dsum d
  JOIN m ON m.file_name = d.file_name AND m.cluster = d.to_cluster
), ab2 AS (
  SELECT p.file_name, p.line_no, p.cluster,
         max(r) FILTER (WHERE to_cluster = p.cluster) AS a,
         min(r) FILTER (WHERE to_cluster <> p.cluster) AS b
  FROM points p LEFT JOIN rr ON rr.file_name = p.file_name AND rr.line_no = p.line_no
  GROUP BY ALL
)
SELECT file_name, count(*) AS n_points,
       avg(CASE WHEN a IS NULL OR b IS NULL THEN NULL WHEN a = b THEN 0.0 ELSE (b - a) / greatest(a, b) END) AS silhouette
FROM ab2 GROUP BY file_name
"""

_EXACT_TEMPLATE = f"""
, ex_sizes AS (SELECT file_name, cluster, count(*) AS n FROM {{pts}} GROUP BY ALL)
, ex_d AS (
  SELECT p.file_name, p.line_no, p.cluster, q.cluster AS to_cluster, sum({_SQDIST}) / s.n AS r
  FROM {{pts}} p JOIN {{pts}} q ON q.file_name = p.file_name
  JOIN ex_sizes s ON s.file_name = q.file_name AND s.cluster = q.cluster
  GROUP BY p.file_name, p.line_no, p.cluster, q.cluster, s.n
), ex_ab AS (
  SELECT file_name, line_no, max(r) FILTER (WHERE to_cluster = cluster) AS a,
         min(r) FILTER (WHERE to_cluster <> cluster) AS b
  FROM ex_d GROUP BY ALL
), ex AS (
  SELECT file_name, count(*) AS n_points,
         avg(CASE WHEN b IS NULL THEN NULL WHEN a = b THEN 0.0 ELSE (b - a) / greatest(a, b) END) AS silhouette
  FROM ex_ab GROUP BY file_name
)
"""

SILHOUETTE_EXACT_SQL = _LABELED_SQL + _EXACT_TEMPLATE.format(pts="points") + "SELECT * FROM ex"
SILHOUETTE_REPORT_SQL = (
    _APPROX_SQL
    + _EXACT_TEMPLATE.format(pts="sample")
    + """
, approx AS (SELECT file_name, count(*) AS n_points, avg(s) AS approx_full FROM scores GROUP BY file_name)
SELECT a.file_name, a.n_points, coalesce(ex.n_points, 0) AS n_sample, a.approx_full,
       ex.silhouette AS exact_sample
FROM approx a LEFT JOIN ex USING (file_name)
"""
)
PICKUP_HOTSPOTS_SQL = _LABELED_SQL + """
, places AS (SELECT file_name, features, count(*) AS n, min(line_no) AS first_line FROM points GROUP BY ALL),
near AS (
  SELECT p.file_name, p.features, p.first_line, q.features AS f2, q.first_line AS other_line, q.n
  FROM places p JOIN places q ON p.file_name = q.file_name
    AND abs(p.features[1] - q.features[1]) <= 0.00305 AND abs(p.features[2] - q.features[2]) <= 0.00305
    AND (p.features[1] - q.features[1]) ** 2 + (p.features[2] - q.features[2]) ** 2 <= 0.00305 ** 2
), counted AS (SELECT file_name, first_line, sum(n) AS n_neighbors FROM near GROUP BY ALL),
core AS (SELECT file_name, first_line FROM counted WHERE n_neighbors >= 10),
links AS (
  SELECT n.file_name, n.first_line, n.other_line FROM near n
  JOIN core a ON a.file_name = n.file_name AND a.first_line = n.first_line
  JOIN core b ON b.file_name = n.file_name AND b.first_line = n.other_line
), reach AS (
  WITH RECURSIVE r(file_name, first_line, low) USING KEY (file_name, first_line) AS (
    SELECT file_name, first_line, first_line FROM core
    UNION
    SELECT l.file_name, l.first_line, min(r.low) FROM r JOIN links l ON l.file_name = r.file_name AND l.other_line = r.first_line
    JOIN recurring.r old ON old.file_name = l.file_name AND old.first_line = l.first_line
    WHERE r.low < old.low GROUP BY ALL
  ) SELECT * FROM r
), labelled AS (
  SELECT n.file_name, n.features, min(r.low) AS border, any_value(c.n_neighbors) AS n_neighbors,
         min(r.low) FILTER (r.first_line = n.first_line) AS own
  FROM near n JOIN counted c ON c.file_name = n.file_name AND c.first_line = n.first_line
  LEFT JOIN reach r ON r.file_name = n.file_name AND r.first_line = n.other_line
  GROUP BY n.file_name, n.features
)
SELECT p.file_name, p.line_no, CAST(n_neighbors AS BIGINT) AS n_neighbors, n_neighbors >= 10 AS is_core,
       coalesce(own, border) AS hotspot
FROM points p JOIN labelled l ON l.file_name = p.file_name AND l.features = p.features
"""
CLUSTER_CENTROIDS_SQL = _LABELED_SQL + """
, coords AS (
  SELECT file_name, cluster, line_no, generate_subscripts(features, 1) AS i, unnest(features) AS x
  FROM points
), per_dim AS (
  SELECT file_name, cluster, i, avg(x) AS mu, sum(x * x) AS sxx, count(*) AS n FROM coords GROUP BY ALL
), dev AS (
  SELECT c.file_name, c.cluster, sum((c.x - d.mu) * (c.x - d.mu)) AS sse
  FROM coords c JOIN per_dim d USING (file_name, cluster, i) GROUP BY ALL
)
SELECT d.file_name, d.cluster, max(d.n) AS n, list(d.mu ORDER BY d.i) AS centroid, max(v.sse) AS sse
FROM per_dim d JOIN dev v USING (file_name, cluster) GROUP BY d.file_name, d.cluster
"""
DUPLICATE_POINT_COUNTS_SQL = _LABELED_SQL + """
SELECT file_name, sum(n)::BIGINT AS n_points, count(*) AS n_distinct_coordinates, max(n) AS n_max_repeat
FROM (SELECT file_name, features, count(*) AS n FROM points GROUP BY ALL) GROUP BY file_name
"""

_VECTOR_SQL = r"""
WITH split AS (
  SELECT file_name, line_no, line,
         string_split(regexp_replace(line, '[ \t\r]+$', ''), ' ') AS fs
  FROM vector_lines
), typed AS (
  SELECT file_name, line_no, line, len(fs) AS width,
         list_transform(fs, lambda x: CASE WHEN regexp_full_match(x, '__DECIMAL__') THEN TRY_CAST(x AS DOUBLE) END) AS features
  FROM split
), wf AS (
  SELECT *, list_bool_and(list_transform(features, lambda v: coalesce(isfinite(v), false))) AS ok FROM typed
), dims AS (
  SELECT file_name, width AS dim FROM (
    SELECT file_name, width, row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, width) AS r
    FROM wf WHERE ok GROUP BY file_name, width) WHERE r = 1
), classified AS (
  SELECT wf.*, dim, CASE WHEN NOT ok THEN 'malformed' WHEN width <> dim THEN 'dimension' END AS reason
  FROM wf LEFT JOIN dims USING (file_name)
), vpoints AS (
  SELECT file_name, line_no, features FROM classified WHERE reason IS NULL
)
""".replace("__DECIMAL__", _DECIMAL)

PARSE_VECTOR_LINES_SQL = _VECTOR_SQL + "SELECT * FROM vpoints"
VECTOR_LINE_REJECTS_SQL = (
    _VECTOR_SQL + "SELECT file_name, line_no, line, reason FROM classified WHERE reason IS NOT NULL"
)
POINT_FILE_PROFILE_SQL = _VECTOR_SQL + """
, coords AS (
  SELECT file_name, generate_subscripts(features, 1) AS i, unnest(features) AS x FROM vpoints
), per_dim AS (
  SELECT file_name, i, min(x) AS lo, max(x) AS hi, avg(x) AS mu FROM coords GROUP BY ALL
), prof AS (
  SELECT file_name, list(lo ORDER BY i) AS min_coord, list(hi ORDER BY i) AS max_coord,
         list(mu ORDER BY i) AS mean_coord FROM per_dim GROUP BY file_name
), counts AS (
  SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE reason IS NULL) AS n_points,
         CAST(max(dim) AS INTEGER) AS dim
  FROM classified GROUP BY file_name
)
SELECT c.file_name, c.n_lines, c.n_points, c.dim, p.min_coord, p.max_coord, p.mean_coord
FROM counts c LEFT JOIN prof p USING (file_name)
"""
