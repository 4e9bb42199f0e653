"""Hotspots: groups of points that crowd together, of any number and shape (density clustering).

Points meet their neighbours in square tiles a few radii wide: a tile gets its own points and
all points around it within the radius.  Points with equal coordinates are one place with a
weight.  Within a tile, both sides are halved until two halves are wholly near each other,
wholly apart, or so small that their distances are taken.  Whole halves are counted at once,
so the work per place grows far less than the number of its neighbours.  The places of a
crowded tile are cut into blocks, and pairs are only counted or reduced, never stored.

Chains of core points are followed on a finer grid.  Its cells are so small that all core
points in one are neighbours, so a cell with core points is one node, however many it has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwise.operators.components import connected_components
from sparkwise.operators.joins import materialize

FILE = "file_name"
TILE_RADII = 4
PLACES_PER_BLOCK = 50_000
# Two sets of places with fewer pairs than this are compared pair by pair.
PAIRS_AT_ONCE = 1 << 16


def _cell(features: Column, width: Column) -> Column:
    return F.transform(features, lambda x: F.floor(x / width))


def _tiles_within(features: Column, reach: float, width: float) -> Column:
    """All tiles that lie within ``reach`` of a point in every dimension, its own included."""
    def extended(starts: Column, steps: Column) -> Column:
        return F.flatten(F.transform(starts, lambda s: F.transform(steps, lambda c: F.concat(s, F.array(c)))))

    steps = F.transform(features, lambda x: F.sequence(F.floor((x - reach) / width), F.floor((x + reach) / width)))
    return F.aggregate(steps, F.array(F.array().cast("array<bigint>")), extended)


def near_blocks(x: np.ndarray, y: np.ndarray, radius: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of rows of ``x`` and ``y`` with a table of which are within the radius.

    Every near pair is in exactly one block.  Where all are, the table has a single row.
    """
    limit = radius * radius
    waiting = [(np.arange(len(x)), np.arange(len(y)))]
    while waiting:
        a, b = waiting.pop()
        own, other = x[a], y[b]
        low, high, other_low, other_high = own.min(axis=0), own.max(axis=0), other.min(axis=0), other.max(axis=0)
        gap = np.maximum(np.maximum(other_low - high, low - other_high), 0)
        if gap @ gap > limit * (1 + 1e-9):
            continue
        span = np.maximum(other_high - low, high - other_low)
        if span @ span <= limit * (1 - 1e-9):
            yield a, b, np.ones((1, len(b)), bool)
        elif len(a) * len(b) <= PAIRS_AT_ONCE:
            far = np.zeros((len(a), len(b)))
            for u, v in zip(own.T, other.T):
                far += (u[:, None] - v) ** 2
            yield a, b, far <= limit
        else:
            width, other_width = high - low, other_high - other_low
            if len(b) == 1 or (len(a) > 1 and width.max() >= other_width.max()):
                order = a[np.argpartition(own[:, width.argmax()], len(a) // 2)]
                waiting += [(order[: len(a) // 2], b), (order[len(a) // 2 :], b)]
            else:
                order = b[np.argpartition(other[:, other_width.argmax()], len(b) // 2)]
                waiting += [(a, order[: len(b) // 2]), (a, order[len(b) // 2 :])]


def _coordinates(table: pa.Table) -> np.ndarray:
    return table["features"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _meet(
    places: DataFrame, others: DataFrame, radius: float, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """``compare`` each tile's places with the others in and around it; both have ``file_name`` and ``features``.

    The others of a crowded tile are dealt into blocks, and its places meet each block on its own.
    """
    width = radius * TILE_RADII
    # A little more than the radius, for rounding.
    others = others.select("*", F.explode(_tiles_within(F.col("features"), radius * 1.001, width)).alias("_tile"))
    sizes = others.groupBy(FILE, "_tile").agg(F.ceil(F.count(F.lit(1)) / PLACES_PER_BLOCK).cast("int").alias("_blocks"))
    sizes = materialize(sizes)
    block = F.pmod(F.xxhash64("features"), F.col("_blocks")).cast("int").alias("_block")
    dealt = others.join(sizes, [FILE, "_tile"]).select("*", block).drop("_blocks")
    # Both sides may come from one table: new columns tell them apart.
    dealt = dealt.select(*[F.col(name).alias(name) for name in dealt.columns])
    visits = places.select("*", _cell(F.col("features"), F.lit(width)).alias("_tile")).join(sizes, [FILE, "_tile"])
    visits = visits.select("*", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_block")).drop("_blocks")
    keys = [FILE, "_tile", "_block"]
    return visits.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInArrow(compare, schema)


def _with_neighbors(places: DataFrame, radius: float) -> DataFrame:
    """``places`` (file_name, features, n, first_line) with ``n_neighbors``, the points within the radius."""

    def count(own: pa.Table, others: pa.Table) -> pa.Table:
        found = np.zeros(len(own), np.int64)
        if len(own) and len(others):
            weights = others["n"].to_numpy().astype(float)
            for a, b, near in near_blocks(_coordinates(own), _coordinates(others), radius):
                found[a] += (near.astype(float) @ weights[b]).astype(np.int64)
        return own.select([FILE, "features", "first_line"]).append_column("n_neighbors", pa.array(found))

    schema = f"{FILE} string, features array<double>, first_line long, n_neighbors long"
    counts = _meet(places.select(FILE, "features", "first_line"), places.select(FILE, "features", "n"), radius, count, schema)
    return counts.groupBy(FILE, "features").agg(F.min("first_line").alias("first_line"), F.sum("n_neighbors").alias("n_neighbors"))


def _reached_nodes(places: DataFrame, radius: float) -> DataFrame:
    """The nodes of each place's core neighbours: links ``node, other`` for core places, ``features, other`` for others.

    ``places`` has a null ``node`` where a place is no core.  Links lead to lower nodes only.
    """
    schema = f"{FILE} string, node long, features array<double>, other long"

    def link(own: pa.Table, others: pa.Table) -> pa.Table:
        pairs = [np.zeros((0, 2), np.int64)]
        if len(own) and len(others):
            # Core places of one node count as one, each other place for itself.
            own = own.sort_by("node")
            nodes = own["node"].fill_null(0).to_numpy()
            is_new = np.append(True, nodes[1:] != nodes[:-1]) | own["node"].is_null().to_numpy()
            group, to = np.cumsum(is_new) - 1, others["node"].to_numpy()
            for a, b, near in near_blocks(_coordinates(own), _coordinates(others), radius):
                a_order, b_order = np.argsort(group[a]), np.argsort(to[b])
                groups, rows = np.unique(group[a[a_order]], return_index=True)
                targets, columns = np.unique(to[b[b_order]], return_index=True)
                if len(near) == len(a):
                    near = near[a_order][:, b_order]
                    near = np.logical_or.reduceat(np.logical_or.reduceat(near, columns, axis=1), rows, axis=0)
                i, j = np.nonzero(np.broadcast_to(near[:, : len(targets)], (len(groups), len(targets))))
                pairs.append(np.stack([groups[i], targets[j]], axis=1))
            first = np.flatnonzero(is_new)
        found = np.unique(np.concatenate(pairs), axis=0)
        if len(found) == 0:
            return own.select([FILE, "node", "features"]).append_column("other", own["node"]).slice(0, 0)
        reached = own.select([FILE, "node", "features"]).take(pa.array(first[found[:, 0]]))
        return reached.append_column("other", pa.array(found[:, 1]))

    cores = places.where("node is not null").select(FILE, "features", "node")
    reached = _meet(places.select(FILE, "features", "node"), cores, radius, link, schema)
    features = F.when(F.col("node").isNull(), F.col("features")).alias("features")
    return reached.where("node is null or node > other").select(FILE, "node", features, "other").distinct()


def find_hotspots(points: DataFrame, radius: float, minimum: int) -> DataFrame:
    """``file_name, line_no, n_neighbors, is_core, hotspot`` for every point of ``points``.

    A core point has at least ``minimum`` points within ``radius``, itself included.
    Core points that are neighbours share a hotspot, and so do chains of them; its id is
    the smallest line number among its core points.  Other points belong to the hotspot
    of a core neighbour (the smallest id of several) or to none.
    """
    places = materialize(
        points.groupBy(FILE, "features").agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first_line"))
    )
    places = materialize(_with_neighbors(places, radius)).withColumn("is_core", F.col("n_neighbors") >= minimum)
    # A cell whose diagonal is the radius, less a little for rounding.
    width = F.lit(radius * (1 - 1e-9)) / F.sqrt(F.size("features").cast("double"))
    places = places.withColumn("cell", _cell(F.col("features"), width))
    nodes = places.where("is_core").groupBy(FILE, "cell").agg(F.min("first_line").alias("line_no"))
    node = F.when(F.col("is_core"), F.col("line_no")).alias("node")
    places = materialize(places.join(materialize(nodes), [FILE, "cell"], "left").select(FILE, "features", "is_core", "n_neighbors", node))

    reached = materialize(_reached_nodes(places, radius))
    links = reached.where("node is not null").select(F.struct(FILE, F.col("node").alias("line_no")).alias("node"), F.struct(FILE, F.col("other").alias("line_no")).alias("other"))
    components = materialize(
        connected_components(links).select(f"node.{FILE}", F.col("node.line_no").alias("node"), F.col("component.line_no").alias("lowest"))
    )
    chosen = reached.where("node is null").select(FILE, "features", F.col("other").alias("node")).join(components, [FILE, "node"], "left")
    chosen = chosen.groupBy(FILE, "features").agg(F.min(F.coalesce("lowest", "node")).alias("_border_hotspot"))
    labelled = places.join(components, [FILE, "node"], "left").join(chosen, [FILE, "features"], "left").select(
        FILE,
        "features",
        "n_neighbors",
        "is_core",
        F.coalesce("lowest", "node", "_border_hotspot").alias("hotspot"),
    )
    return points.select(FILE, "line_no", "features").join(labelled, [FILE, "features"]).drop("features")
