"""k-means per point file: Lloyd's algorithm from a deterministic or a randomised parallel start.

A *model* is one clustering, identified by the model keys: the file name, plus
``k`` when several values of k are fitted together (the points are then repeated
once per k with ``explode``, so one pass over the data serves every k).

Centres are a table with one row per model: the model keys and
``centers ARRAY<ARRAY<DOUBLE>>``.  Every Lloyd round joins it to the points,
assigns each point to its nearest centre by a projection, takes the new centres
as grouped means and writes the next table, so all files are fitted in the same
passes, no centre travels to the driver, and every round's plan stays shallow.

Passes over the points read them in blocks: one row holds some thousand points of a model
as a matrix, so a join attaches the centres once per block, and distances are taken with
NumPy.  A block hands on one row per centre.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkwise.functions.random import TWO_POW_32, hash_uniform
from sparkwise.functions.vectors import nearest_index
from sparkwise.operators.joins import materialize

FILE = "file_name"
OVERSAMPLING_ROUNDS = 5
RECLUSTER_ROUNDS = 10


def first_distinct_centers(points: DataFrame, ks: int | Sequence[int]) -> DataFrame:
    """Deterministic starts: each file's first k points in line order that differ in coordinates.

    With a single ``k`` there is one model per file; with a list, one per file
    and k.  A file with fewer than k distinct points is an error.
    """
    most = ks if isinstance(ks, int) else max(ks)
    distinct = points.groupBy(FILE, "features").agg(F.min("line_no").alias("line_no"))
    in_order = Window.partitionBy(FILE).orderBy("line_no")
    first = distinct.withColumn("_r", F.row_number().over(in_order)).where(F.col("_r") <= most)
    listed = first.groupBy(FILE).agg(F.sort_array(F.collect_list(F.struct("line_no", "features"))).alias("_first"))
    too_few = F.raise_error(F.concat(FILE, F.lit(f": fewer than {most} distinct points")))
    centers = F.when(F.size("_first") >= most, F.col("_first.features")).otherwise(too_few)
    starts = listed.select(FILE, centers.alias("centers"))
    if not isinstance(ks, int):
        starts = with_k(starts, ks).select(FILE, "k", F.slice("centers", 1, F.col("k")).alias("centers"))
    return materialize(starts)


def model_keys(centers: DataFrame) -> list[str]:
    return [c for c in centers.columns if c != "centers"]


def with_centers(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Attach each point's model centres as column ``centers``; points of unknown models are dropped.

    Points without a column ``k`` meet the centres of every k of their file.
    """
    return points.join(centers, [key for key in model_keys(centers) if key in points.columns])


def assign(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Label every point with its nearest centre of its model (ties to the lower index).

    Points of models without centres are dropped.
    """
    return with_centers(points, centers).withColumn(
        "cluster", nearest_index(F.col("features"), F.col("centers"))
    ).drop("centers")


def point_blocks(points: DataFrame, keys: list[str], seed: int | None = None) -> DataFrame:
    """The points of each model in blocks: ``keys``, and ``lines`` and ``coords`` as packed numbers.

    With a ``seed``, also ``uniforms``: a hash uniform for each point, to draw samples with.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            place = pa.array(np.arange(len(table)))
            groups = table.select(keys).append_column("_at", place).group_by(keys).aggregate([("_at", "list")])
            packed = {"lines": [], "coords": []} | ({} if seed is None else {"uniforms": []})
            for at in groups["_at_list"].combine_chunks():
                own = table.take(at.values)
                packed["lines"].append(own["line_no"].to_numpy().astype(np.int64).tobytes())
                packed["coords"].append(own["features"].combine_chunks().flatten().to_numpy().tobytes())
                if seed is not None:
                    packed["uniforms"].append(own["_u"].to_numpy().tobytes())
            columns = [groups[key].combine_chunks() for key in keys] + [pa.array(x, pa.binary()) for x in packed.values()]
            yield pa.RecordBatch.from_arrays(columns, [*keys, *packed])

    types = dict(points.dtypes)
    schema = ", ".join(f"`{key}` {types[key]}" for key in keys)
    uniform = [] if seed is None else [hash_uniform(seed, F.col(FILE), F.col("line_no")).alias("_u")]
    schema += ", lines binary, coords binary" + ("" if seed is None else ", uniforms binary")
    return points.select(*keys, "line_no", "features", *uniform).mapInArrow(pack, schema)


def _squared_distances(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A block's points, its model's centres, and the squared distance of each two."""
    centers = np.array(block["centers"], float)
    points = np.frombuffer(block["coords"]).reshape(-1, centers.shape[1])
    far = np.zeros((len(points), len(centers)))
    for x, c in zip(points.T, centers.T):
        far += (x[:, None] - c) ** 2
    return points, centers, far


def _near_points(blocks: DataFrame, centers: DataFrame) -> DataFrame:
    """Per block and centre with points nearest to it (ties to the lower index): model keys and ``cluster``,
    their number ``n``, the sum ``shift`` of their offsets from the centre, and that of their squared distances ``cost``.
    """
    keys = model_keys(centers)

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for block in batch.to_pylist():
                points, middle, far = _squared_distances(block)
                near = far.argmin(axis=1)
                n, cost = np.bincount(near), np.bincount(near, far.min(axis=1))
                shift = np.array([np.bincount(near, x - c[near]) for x, c in zip(points.T, middle.T)])
                own = {key: block[key] for key in keys}
                rows += [own | {"cluster": j, "n": n[j], "shift": shift[:, j], "cost": cost[j]} for j in np.flatnonzero(n)]
            yield pa.RecordBatch.from_pylist(rows, result)

    types = dict(centers.dtypes)
    arrow = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64()}
    own = [(key, arrow[types[key]]) for key in keys]
    result = pa.schema([*own, ("cluster", pa.int32()), ("n", pa.int64()), ("shift", pa.list_(pa.float64())), ("cost", pa.float64())])
    schema = ", ".join(f"`{key}` {types[key]}" for key in keys)
    return with_centers(blocks, centers).select(*keys, "coords", "centers").mapInArrow(
        sum_up, f"{schema}, cluster int, n long, shift array<double>, cost double"
    )


def _drawn_points(blocks: DataFrame, centers: DataFrame, k: int | None, seed: int, times_k: int) -> DataFrame:
    """Random points of each model, numbered ``_r`` from 1: model keys, ``_r, features``.

    They are the ``times_k * k`` points (one if that is 0) whose exponential clocks ring first.  A
    clock runs at the rate of the squared distance to the nearest centre, or evenly if there are no
    centres yet.  Each block hands on only as many points as its model can gain.  ``k`` may be a
    model key instead.
    """
    keys = model_keys(centers)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch.to_pylist()):
                lines = np.frombuffer(block["lines"], np.int64)
                points = np.frombuffer(block["coords"]).reshape(len(lines), -1)
                rate = _squared_distances(block)[2].min(axis=1) if block["centers"] else np.ones(len(lines))
                # The same numbers as ``hash_uniform``.
                name = ":".join(map(str, [seed, *(block[key] for key in keys), ""])).encode()
                digests = b"".join([hashlib.md5(b"%s%d" % (name, line)).digest()[:4] for line in lines.tolist()])
                uniforms = np.frombuffer(digests, ">u4") / TWO_POW_32
                apart = np.flatnonzero(rate)
                rings = -np.log(1 - uniforms[apart]) / rate[apart]
                first = np.lexsort((lines[apart], rings))[: max(times_k * (k or block["k"]), 1)]
                at = apart[first]
                own = [batch[key].take(pa.array(np.full(len(at), i))) for key in keys]
                ends = pa.array(np.arange(len(at) + 1, dtype=np.int32) * points.shape[1])
                features = pa.ListArray.from_arrays(ends, pa.array(points[at].reshape(-1)))
                columns = [*own, pa.array(lines[at]), features, pa.array(rings[first])]
                yield pa.RecordBatch.from_arrays(columns, [*keys, "line_no", "features", "_rings"])

    types = dict(centers.dtypes)
    schema = ", ".join(f"`{key}` {types[key]}" for key in keys)
    rung = with_centers(blocks, centers).select(*keys, "lines", "coords", "centers").mapInArrow(
        draw, f"{schema}, line_no long, features array<double>, _rings double"
    )
    numbered = rung.withColumn("_r", F.row_number().over(Window.partitionBy(*keys).orderBy("_rings", "line_no")))
    most = F.greatest(times_k * (F.lit(k) if k else F.col("k")), F.lit(1))
    return numbered.where(F.col("_r") <= most).select(*keys, "_r", "features")


def _moved_centers(near: DataFrame, keys: list[str]) -> DataFrame:
    """Per model, a map from each cluster with points to the way from its centre to their mean."""
    shift = vector_to_array(Summarizer.sum(array_to_vector(F.col("shift"))))
    sums = near.groupBy(*keys, "cluster").agg(shift.alias("shift"), F.sum("n").alias("n"))
    way = F.transform("shift", lambda x: x / F.col("n"))
    return sums.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("cluster", way))).alias("moved"))


def lloyd(points: DataFrame, centers: DataFrame, rounds: int) -> DataFrame:
    """Run ``rounds`` Lloyd rounds for every model; a centre with no points stays."""
    return lloyd_on_blocks(materialize(point_blocks(points, model_keys(centers))), centers, rounds)


def lloyd_on_blocks(blocks: DataFrame, centers: DataFrame, rounds: int) -> DataFrame:
    """The same over a stored table of ``point_blocks``."""
    keys = model_keys(centers)
    for _ in range(rounds):
        moved = _moved_centers(_near_points(blocks, centers), keys)
        now = F.transform(
            "centers", lambda c, i: F.coalesce(F.zip_with(c, F.element_at("moved", i), lambda x, way: x + way), c)
        )
        centers = materialize(centers.join(moved, keys, "left").select(*keys, now.alias("centers")))
    return centers


def with_k(points: DataFrame, ks: Sequence[int]) -> DataFrame:
    """Repeat every point once per k (a ``k`` column), to fit several k in one pass."""
    return points.withColumn("k", F.explode(F.array(*[F.lit(int(k)) for k in ks])))


def fit_lloyd(points: DataFrame, k: int, rounds: int) -> DataFrame:
    """Deterministic k-means per file: first-distinct start, then ``rounds`` Lloyd rounds."""
    return lloyd(points, first_distinct_centers(points, k), rounds)


def fit_lloyd_many(points: DataFrame, ks: Sequence[int], rounds: int) -> DataFrame:
    """Deterministic k-means per file for every k in ``ks``, sharing every pass over the points."""
    return lloyd(with_k(points, ks), first_distinct_centers(points, list(ks)), rounds)


def centers_report(points: DataFrame, centers: DataFrame) -> DataFrame:
    """One row per (model, centre): model keys, ``cluster, center, n_points``."""
    return _weighted_centers(point_blocks(points, model_keys(centers)), centers)


def _weighted_centers(blocks: DataFrame, centers: DataFrame) -> DataFrame:
    """The same over ``point_blocks``."""
    keys = model_keys(centers)
    listed = centers.select(*keys, F.posexplode("centers").alias("cluster", "center"))
    near = _near_points(blocks, centers)
    counts = near.groupBy(*keys, "cluster").agg(F.sum("n").alias("n_points"))
    return listed.join(counts, [*keys, "cluster"], "left").select(
        *keys, "cluster", "center", F.coalesce("n_points", F.lit(0)).cast("bigint").alias("n_points")
    )


def nearest_sums(blocks: DataFrame, centers: DataFrame) -> DataFrame:
    """Per model and cluster with points: their number ``n`` and summed squared distance ``cost``."""
    near = _near_points(blocks, centers)
    return near.groupBy(*model_keys(centers), "cluster").agg(F.sum("n").alias("n"), F.sum("cost").alias("cost"))


def sampled_points(blocks: DataFrame, centers: DataFrame, sizes: DataFrame, m: int, seed: int) -> DataFrame:
    """A sample of about ``m // k`` points of each cluster: model keys, ``line_no, features, cluster, _u``.

    A point is drawn if its hash uniform lies below its cluster's share, as in
    ``clusters.sample_per_cluster``.  Models have a ``k``; ``sizes`` has ``n`` per cluster.
    """
    keys = model_keys(centers)
    share = F.least(F.floor(F.lit(m) / F.col("k")) / F.col("n"), F.lit(1.0))
    shares = sizes.groupBy(*keys).agg(F.collect_list(F.struct("cluster", share.alias("share"))).alias("shares"))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch.to_pylist()):
                points, centers, far = _squared_distances(block)
                near, below = far.argmin(axis=1), np.zeros(len(centers))
                for entry in block["shares"]:
                    below[entry["cluster"]] = entry["share"]
                at = np.flatnonzero(np.frombuffer(block["uniforms"]) < below[near])
                own = [batch[key].take(pa.array(np.full(len(at), i))) for key in keys]
                ends = pa.array(np.arange(len(at) + 1, dtype=np.int32) * points.shape[1])
                features = pa.ListArray.from_arrays(ends, pa.array(points[at].reshape(-1)))
                columns = [np.frombuffer(block["lines"], np.int64)[at], near[at].astype(np.int32), np.frombuffer(block["uniforms"])[at]]
                arrays = [*own, features, *map(pa.array, columns)]
                yield pa.RecordBatch.from_arrays(arrays, [*keys, "features", "line_no", "cluster", "_u"])

    types = dict(centers.dtypes)
    schema = ", ".join(f"`{key}` {types[key]}" for key in keys)
    rows = with_centers(blocks, centers.join(materialize(shares), keys))
    return rows.select(*keys, "lines", "coords", "uniforms", "centers", "shares").mapInArrow(
        draw, f"{schema}, features array<double>, line_no long, cluster int, _u double"
    )


def silhouettes(blocks: DataFrame, centers: DataFrame, clusters: DataFrame) -> DataFrame:
    """Per model, its mean silhouette over all points against the samples that ``clusters`` sums up.

    ``clusters`` is a table of ``clusters.cluster_rows`` with expected sample sizes ``w``.
    The mean is null where a model has a single cluster with points.
    """
    keys = model_keys(centers)
    entry = F.struct("cluster", "m", "mu", "v", "w")
    listed = materialize(clusters.groupBy(*keys).agg(F.sort_array(F.collect_list(entry)).alias("clusters")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, counts = [], []
            for block in batch.to_pylist():
                points, _, far = _squared_distances(block)
                mean = np.zeros((len(points), len(block["clusters"])))
                for j, other in enumerate(block["clusters"]):
                    if other["m"]:
                        for x, mu in zip(points.T, other["mu"]):
                            mean[:, j] += (x - mu) ** 2
                        mean[:, j] = other["m"] * (mean[:, j] + other["v"]) / other["w"]
                own = np.searchsorted([other["cluster"] for other in block["clusters"]], far.argmin(axis=1))
                row = np.arange(len(points))
                a = mean[row, own]
                mean[row, own] = np.inf
                b = mean.min(axis=1)
                differ = a != b
                scored = len(points) if mean.shape[1] > 1 else 0
                sums.append(float(((b - a)[differ] / np.maximum(a, b)[differ]).sum()) if scored else 0.0)
                counts.append(scored)
            yield pa.RecordBatch.from_arrays([*(batch[key] for key in keys), pa.array(sums, pa.float64()), pa.array(counts, pa.int64())], [*keys, "s", "n"])

    types = dict(centers.dtypes)
    schema = ", ".join(f"`{key}` {types[key]}" for key in keys)
    rows = with_centers(blocks, centers.join(listed, keys)).select(*keys, "coords", "centers", "clusters")
    sums = rows.mapInArrow(score, f"{schema}, s double, n long").groupBy(*keys).agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    return sums.select(*keys, F.when(F.col("n") > 0, F.col("s") / F.col("n")).alias("silhouette"))


def clustering_cost(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Per model: points and the sum of squared distances to the nearest centre."""
    keys = model_keys(centers)
    near = _near_points(point_blocks(points, keys), centers)
    return near.groupBy(*keys).agg(F.sum("n").alias("n_points"), F.sum("cost").alias("cost"))


def _reclustered(keys: list[str], seed: int):
    """Draw the starting centres of one model from its weighted candidates."""

    def choose(candidates: pd.DataFrame) -> pd.DataFrame:
        first = candidates.iloc[0]
        rows = candidates.sort_values("cluster")
        points, weights = np.array(rows["center"].tolist()), rows["n_points"].to_numpy(float)
        draw = np.random.default_rng(seed)
        centers = points[[draw.choice(len(points), p=weights / weights.sum())]]
        far = ((points - centers[0]) ** 2).sum(axis=1)
        while len(centers) < first["k"] and (weights * far).sum() > 0:
            new = points[draw.choice(len(points), p=weights * far / (weights * far).sum())]
            centers = np.vstack([centers, new])
            far = np.minimum(far, ((points - new) ** 2).sum(axis=1))
        for _ in range(RECLUSTER_ROUNDS):
            near = ((points[:, None] - centers[None]) ** 2).sum(axis=2).argmin(axis=1)
            for j in set(near.tolist()):
                centers[j] = np.average(points[near == j], axis=0, weights=weights[near == j])
        return pd.DataFrame({**{key: [first[key]] for key in keys}, "centers": [centers.tolist()]})

    return choose


def parallel_start(points: DataFrame, ks: int | Sequence[int], seed: int) -> DataFrame:
    """Randomised starts by oversampling (k-means||), for all files and every k in the same passes.

    Each model begins with one random point.  In each of a few passes it gains ``2 k``
    candidates, drawn with a chance that grows with a point's squared distance from the
    candidates so far: the points where an exponential clock of that rate rings first.
    The candidates, weighted by the points nearest to them, are then clustered on their
    own; there are at most ``1 + 10 k`` of them, however many points there are.

    Clocks run on hashes of the seed, file name and line number, so a start doesn't
    depend on partitioning.  A file with fewer than k distinct points gets as many centres.
    """
    return parallel_start_on_blocks(materialize(point_blocks(points, [FILE])), ks, seed)


def parallel_start_on_blocks(blocks: DataFrame, ks: int | Sequence[int], seed: int) -> DataFrame:
    """The same over a stored table of ``point_blocks`` by file."""
    several = not isinstance(ks, int)
    keys = [FILE, "k"] if several else [FILE]
    k = None if several else ks
    models = blocks.select(FILE).distinct()
    models = with_k(models, ks) if several else models
    none = models.select(*keys, F.array().cast("array<array<double>>").alias("centers"))
    first = _drawn_points(blocks, none, k, seed, 0)
    centers = materialize(first.select(*keys, F.array("features").alias("centers")))
    for turn in range(1, OVERSAMPLING_ROUNDS + 1):
        new = _drawn_points(blocks, centers, k, seed + turn, 2).groupBy(*keys).agg(
            F.sort_array(F.collect_list(F.struct("_r", "features"))).alias("_new")
        )
        more = F.concat("centers", F.coalesce("_new.features", F.array()))
        centers = materialize(centers.join(new, keys, "left").select(*keys, F.array_distinct(more).alias("centers")))
    weighted = _weighted_centers(blocks, centers).where("n_points > 0")
    if not several:
        weighted = weighted.withColumn("k", F.lit(ks))
    types = dict(centers.dtypes)
    schema = ", ".join([*(f"`{key}` {types[key]}" for key in keys), "centers array<array<double>>"])
    return materialize(weighted.groupBy(*keys).applyInPandas(_reclustered(keys, seed), schema))


def fit_parallel(points: DataFrame, ks: int | Sequence[int], rounds: int, seed: int) -> DataFrame:
    """k-means per file (and k, for a list) from the randomised parallel start."""
    blocks = materialize(point_blocks(points, [FILE]))
    return lloyd_on_blocks(blocks, parallel_start_on_blocks(blocks, ks, seed), rounds)
