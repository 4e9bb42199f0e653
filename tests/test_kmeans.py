import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkwise.functions.random import hash_uniform
from sparkwise.operators import kmeans as K

SCHEMA = "file_name string, line_no long, features array<double>"


def _points(spark, coords):
    return spark.createDataFrame([("f", i + 1, [float(x) for x in c]) for i, c in enumerate(coords)], SCHEMA)


def _by_model(centers):
    return {tuple(r)[:-1]: r.centers for r in centers.collect()}


def test_two_rounds_on_four_points(spark):
    pts = _points(spark, [(0, 0), (2, 0), (10, 0), (12, 0)])
    start = K.first_distinct_centers(pts, 2)
    assert _by_model(start) == {("f",): [[0.0, 0.0], [2.0, 0.0]]}
    assert _by_model(K.lloyd(pts, start, 1)) == {("f",): [[0.0, 0.0], [8.0, 0.0]]}
    assert _by_model(K.lloyd(pts, start, 3)) == {("f",): [[1.0, 0.0], [11.0, 0.0]]}


def test_start_skips_repeated_points_and_rejects_too_few(spark):
    pts = _points(spark, [(1, 1)] * 30 + [(2, 2), (3, 3)])
    assert _by_model(K.first_distinct_centers(pts, 3)) == {("f",): [[1.0, 1.0], [2.0, 2.0], [3.0, 3.0]]}
    with pytest.raises(Exception, match="fewer than 4 distinct points"):
        K.first_distinct_centers(pts, 4)


def test_many_files_are_fitted_together(spark):
    """Each file starts with many equal points; all files are fitted in the same passes."""
    pts = spark.range(40_000).selectExpr(
        "concat('f', id % 200) as file_name", "id as line_no", "array(double(if(id < 39600, 1, id div 200))) as features"
    )
    centers = _by_model(K.fit_lloyd(pts, 3, 1))
    assert len(centers) == 200
    assert all(c == [[1.0], [198.0], [199.0]] for c in centers.values())


def _numpy_lloyd(rows, k, rounds):
    rows = sorted(rows)
    pts = np.array([r[1] for r in rows])
    centers = []
    for _, c in rows:
        if list(c) not in centers:
            centers.append(list(c))
        if len(centers) == k:
            break
    centers = np.array(centers)
    for _ in range(rounds):
        d = ((pts[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
        lab = d.argmin(axis=1)
        for j in range(k):
            if (lab == j).any():
                centers[j] = pts[lab == j].mean(axis=0)
    d = ((pts[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    return centers, d.argmin(axis=1), d.min(axis=1).sum()


def test_assign_ties_go_to_lower_index(spark):
    pts = _points(spark, [(5, 0)])
    centers = spark.createDataFrame([("f", [[0.0, 0.0], [10.0, 0.0]])], "file_name string, centers array<array<double>>")
    row = K.assign(pts, centers).first()
    assert row.cluster == 0


def test_parallel_start_finds_the_groups_of_many_files(spark):
    """1,000 files with four far groups each, fitted in the same passes, whatever the partitions."""
    points = spark.range(40_000).selectExpr(
        "concat('f', id % 1000) as file_name",
        "id as line_no",
        "array(double(100 * (id div 1000 % 4) + id div 4000 / 10), double(id % 1000)) as features",
    )
    centers = _by_model(K.fit_parallel(points, 4, 2, seed=7))
    assert len(centers) == 1000
    want = [0.45, 100.45, 200.45, 300.45]
    for (name,), found in centers.items():
        assert sorted(c[0] for c in found) == pytest.approx(want) and {c[1] for c in found} == {float(name[1:])}
    some = points.where("file_name in ('f1', 'f2')")
    again = _by_model(K.parallel_start(some.repartition(3), [2, 4], seed=7))
    assert again == _by_model(K.parallel_start(some.coalesce(1), [2, 4], seed=7))
    assert {key: len(c) for key, c in again.items()} == {(f, k): k for f in ("f1", "f2") for k in (2, 4)}


def test_parallel_start_with_few_distinct_points(spark):
    centers = _by_model(K.parallel_start(_points(spark, [(1, 1)] * 5 + [(2, 2)]), 4, seed=1))
    assert sorted(centers[("f",)]) == [[1.0, 1.0], [2.0, 2.0]]


def _uniform(seed, file_name, line_no):
    import hashlib

    return int(hashlib.md5(f"{seed}:{file_name}:{line_no}".encode()).hexdigest()[:8], 16) / 2**32


def _brute_force_sweep_score(file_name, rows, k, m, seed, rounds):
    rows = sorted(rows)
    pts = np.array([r[1] for r in rows])
    centers, labels, _ = _numpy_lloyd(rows, k, rounds)
    t = m // k
    sizes = {j: int((labels == j).sum()) for j in set(labels.tolist())}
    sample = {}
    for j in sizes:
        members = [(i, _uniform(seed, file_name, rows[i][0])) for i in range(len(rows)) if labels[i] == j]
        kept = [(u, rows[i][0], i) for i, u in members if u < min(t / sizes[j], 1.0)]
        sample[j] = [i for _, _, i in sorted(kept)[:t]]
    scores = []
    for p in range(len(rows)):
        ratios = {}
        for j, idx in sample.items():
            d = float(((pts[idx] - pts[p]) ** 2).sum()) if idx else 0.0
            ratios[j] = d / min(t, sizes[j])
        a = ratios[labels[p]]
        others = [r for j, r in ratios.items() if j != labels[p]]
        b = min(others) if others else None
        if b is None:
            continue
        scores.append(0.0 if a == b else (b - a) / max(a, b))
    return sum(scores) / len(scores)


def test_passes_read_points_in_blocks(spark):
    # Two made-up files of different dimension; the second has a tie and a centre without points.
    rows = [("a", i, [float(i % 7), 1.0]) for i in range(3000)] + [("b", i, [float(i)]) for i in range(3)]
    points = spark.createDataFrame(rows, "file_name string, line_no long, features array<double>").coalesce(1)
    blocks = K.point_blocks(points, ["file_name"])
    assert blocks.count() == 2
    centers = spark.createDataFrame([("a", [[0.0, 1.0], [6.0, 1.0]]), ("b", [[0.0], [2.0], [9.0]])], "file_name string, centers array<array<double>>")
    cost = {r.file_name: (r.n_points, r.cost) for r in K.clustering_cost(points, centers).collect()}
    assert cost == {"a": (3000, sum(min(i % 7, 6 - i % 7) ** 2 for i in range(3000))), "b": (3, 1.0)}
    moved = {r.file_name: r.centers for r in K.lloyd(points, centers, 1).collect()}
    assert moved["b"] == [[0.5], [2.0], [9.0]]


def test_blocks_hand_on_only_points_that_may_be_drawn(spark):
    points = _points(spark, [(i, i % 7) for i in range(500)]).coalesce(1)
    blocks = K.point_blocks(points, ["file_name"])
    centers = blocks.select("file_name", F.expr("array(array(0D, 0D))").alias("centers"))
    drawn = K._drawn_points(blocks, centers, 3, 7, 2)
    assert drawn.count() == 6
    # The clocks, stated point by point.
    far = F.expr("aggregate(features, 0D, (s, x) -> s + x * x)")
    rings = -F.log(1 - hash_uniform(7, F.col("file_name"), F.col("line_no"))) / far
    expected = points.where(far > 0).orderBy(rings).limit(6)
    assert [r.features for r in drawn.orderBy("_r").collect()] == [r.features for r in expected.collect()]
