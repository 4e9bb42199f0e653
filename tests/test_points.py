import math

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches_sql
from sparkwise.operators import clusters as C
from sparkwise.plans import points as P
from sparkwise.sources import points as S

ORACLE_QUERIES = [
    "parse_labeled_points",
    "labeled_point_rejects",
    "cluster_sizes",
    "sample_per_cluster",
    "sample_per_cluster_capped",
    "cluster_distance_sums",
    "silhouette_points",
    "silhouette_approx",
    "silhouette_approx_realized",
    "silhouette_exact",
    "silhouette_by_cluster",
    "silhouette_report",
    "cluster_centroids",
    "duplicate_point_counts",
    "parse_vector_lines",
    "vector_line_rejects",
    "point_file_profile",
]


@pytest.mark.parametrize("name", ORACLE_QUERIES)
def test_matches_sql_statement(spark, small_dir, name):
    df = getattr(P, name)(spark, small_dir)
    assert_matches_sql(df, getattr(P, name.upper() + "_SQL"), small_dir, rel=1e-7)


SCHEMA = "file_name string, line_no long, features array<double>, cluster int"


def _points(spark, coords, labels, file_name="f"):
    return spark.createDataFrame(
        [(file_name, i + 1, [float(x) for x in c], l) for i, (c, l) in enumerate(zip(coords, labels))], SCHEMA
    )


FOUR = [(0, 0), (2, 0), (10, 0), (12, 0)]
LABELS = [0, 0, 1, 1]


def _scores(df):
    return [r.s for r in df.orderBy("line_no").collect()]


def test_exact_silhouette_whole_cluster_denominators(spark):
    pts = _points(spark, FOUR, LABELS)
    assert _scores(C.silhouette_points(pts, pts, denominator="whole")) == pytest.approx(
        [120 / 122, 80 / 82, 80 / 82, 120 / 122]
    )
    assert C.silhouette_exact(pts).first().silhouette == pytest.approx(0.979608, abs=1e-6)


def test_approx_silhouette_expected_denominators(spark):
    pts = _points(spark, FOUR, LABELS)
    sample = pts.where(F.col("line_no") != 2)
    assert _scores(C.silhouette_points(pts, sample, 1.0)) == pytest.approx([1, 160 / 164, 96 / 100, 140 / 144])


def test_unsampled_cluster_counts_as_zero_neighbour(spark):
    pts = _points(spark, FOUR, LABELS)
    sample = pts.where(F.col("line_no") == 1)
    assert _scores(C.silhouette_points(pts, sample, 1.0)) == pytest.approx([0, -1, 1, 1])
    realized = _scores(C.silhouette_points(pts, sample, None, "realized"))
    assert realized == [None, None, None, None]


def test_singletons_and_single_cluster(spark):
    two = _points(spark, [(0, 0), (5, 5)], [0, 1])
    assert C.silhouette_exact(two).first().silhouette == 1.0
    one = _points(spark, [(0, 0), (5, 5)], [3, 3])
    row = C.silhouette_exact(one).first()
    assert row.silhouette is None and row.n_points == 2


def test_translation_scaling_and_relabelling_leave_scores(spark):
    coords = [(math.sin(i) * 3 + (i % 3) * 10, math.cos(i * 1.7) * 2) for i in range(60)]
    labels = [i % 3 for i in range(60)]
    base = C.silhouette_exact(_points(spark, coords, labels)).first().silhouette
    moved = [(x * 2.5 + 1e6, y * 2.5 - 1e6) for x, y in coords]
    relabelled = [{0: 7, 1: 42, 2: 0}[l] for l in labels]
    other = C.silhouette_exact(_points(spark, moved, relabelled)).first().silhouette
    assert other == pytest.approx(base, rel=1e-6)


def test_sample_ignores_partitioning(spark, small_dir):
    pts = P._labeled(spark, small_dir)
    a = {(r.file_name, r.line_no) for r in C.sample_per_cluster(pts, 100, 42).collect()}
    b = {(r.file_name, r.line_no) for r in C.sample_per_cluster(pts.repartition(7), 100, 42).collect()}
    assert a == b and a


def test_capped_sample_is_subset_of_poisson_sample(spark, small_dir):
    pts = P._labeled(spark, small_dir)
    capped = C.sample_per_cluster_capped(pts, 500, 42, t=20)
    full = C.sample_per_cluster(pts, 20, 42)
    assert capped.select("file_name", "line_no").subtract(full.select("file_name", "line_no")).count() == 0
    per_cluster = capped.groupBy("file_name", "cluster").count().collect()
    assert max(r["count"] for r in per_cluster) <= 20


def test_approx_equals_exact_when_t_covers_every_cluster(spark, small_dir):
    pts = P._labeled(spark, small_dir)
    sample = C.sample_per_cluster(pts, 10**9, 42)
    approx = {r.file_name: r.silhouette for r in C.mean_silhouette(C.silhouette_points(pts, sample, 10.0**9)).collect()}
    exact = {r.file_name: r.silhouette for r in C.silhouette_exact(pts).collect()}
    assert approx == pytest.approx(exact, rel=1e-9)


def _lines(spark, texts):
    return spark.createDataFrame(
        [("f", i + 1, t) for i, t in enumerate(texts)], "file_name string, line_no long, line string"
    )


def test_labeled_point_parsing(spark):
    texts = ["0.5,-4.25,2", "1,2,3 ", "1e1,2,0\r", "NaN,1,1", "1,2", "1,2,1.0", "", "Lat,Lon,Cluster", "1,2,3,4"]
    rows = {r.line_no: r for r in S.classify_labeled_points(_lines(spark, texts)).collect()}
    assert rows[1].features == [0.5, -4.25] and rows[1].cluster == 2 and rows[1].reason is None
    assert rows[3].features == [10.0, 2.0]
    assert [rows[i].reason for i in range(1, 10)] == [
        None, None, None, "malformed", "dimension", "malformed", "malformed", "malformed", "dimension"
    ]


def test_vector_line_parsing(spark):
    texts = ["1 2 3 ", "1 2 3", "1  2 3", " 1 2 3", "1 NaN 3", "1 2", "", "4 5 6\t"]
    rows = {r.line_no: r for r in S.classify_vector_lines(_lines(spark, texts)).collect()}
    assert rows[1].features == [1.0, 2.0, 3.0]
    assert [rows[i].reason for i in range(1, 9)] == [
        None, None, "malformed", "malformed", "malformed", "dimension", "malformed", None
    ]


def test_silhouette_sweep_agrees_with_single_scores(spark, small_dir):
    rows = {(r.file_name, r.t): r for r in P.silhouette_sweep_report(spark, small_dir, ts=(50, 100, 10_000)).collect()}
    for t in (50, 100):
        for r in P.silhouette_approx(spark, small_dir, t=t).collect():
            assert rows[r.file_name, t].approx_silhouette == pytest.approx(r.silhouette)
            assert rows[r.file_name, t].n_points == r.n_points
    for r in P.silhouette_exact(spark, small_dir).collect():
        for t in (50, 100, 10_000):
            assert rows[r.file_name, t].exact_silhouette == pytest.approx(r.silhouette)
        # With every point in the sample both scores are the same.
        assert rows[r.file_name, 10_000].approx_silhouette == pytest.approx(r.silhouette)
        assert rows[r.file_name, 10_000].n_sample == rows[r.file_name, 50].n_points
