"""Connected components of a graph that is larger than any machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwise.operators.joins import materialize


def _low_stars(edges: DataFrame) -> DataFrame:
    """Every node's lowest neighbour or itself, joined back to the node's edges."""
    low = edges.groupBy("node").agg(F.min("other").alias("low"))
    return edges.join(low.withColumn("low", F.least("low", "node")), "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (node, other: of one orderable type) to the lowest node it can reach.

    Alternating star steps: each node first hands its lowest neighbour to its
    higher neighbours, then to its lower ones.  Every step is a grouped minimum
    and a join, so a node with very many links is pre-aggregated and its join
    partition can be split.  Steps end when the edges stop changing, which takes
    about the logarithm of the longest chain.  Null nodes and loops are ignored;
    the lowest node of a component isn't listed.
    """
    edges = materialize(
        edges.where("node is not null and other is not null and node != other")
        .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
        .distinct()
    )
    seen = None
    while True:
        mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if mark == seen or mark[0] == 0:
            return edges.select("node", F.col("other").alias("component"))
        seen = mark
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (
            _low_stars(both)
            .where("other > node")
            .select(F.col("other").alias("node"), F.col("low").alias("other"))
            .where("node != other")
            .distinct()
        )
        small = _low_stars(materialize(large))
        links = small.select(F.col("other").alias("node"), F.col("low").alias("other")).unionByName(
            small.select("node", F.col("low").alias("other"))
        )
        edges = materialize(links.where("node != other").distinct())
