"""Hotspots against a plain search over all pairs, and against SQL on the pickups."""

import random

import numpy as np
import pytest

from oracle import assert_matches_sql
from sparkwise.operators import hotspots
from sparkwise.operators.hotspots import find_hotspots
from sparkwise.plans import points as P

SCHEMA = "file_name string, line_no long, features array<double>"


def _by_definition(rows, radius, minimum):
    found = {}
    for name in {row[0] for row in rows}:
        own = {line: x for f, line, x in rows if f == name}
        near = {a: [b for b in own if sum((u - v) ** 2 for u, v in zip(own[a], own[b])) <= radius**2] for a in own}
        core = {a for a in own if len(near[a]) >= minimum}
        label = {a: a for a in core}
        changed = True
        while changed:
            changed = False
            for a in core:
                low = min(label[b] for b in near[a] if b in core)
                changed, label[a] = changed or low < label[a], low
        for a in own:
            choices = [label[b] for b in near[a] if b in core]
            found[name, a] = (len(near[a]), a in core, label.get(a, min(choices, default=None)))
    return found


@pytest.mark.parametrize("dimensions, per_block", [(1, 1000), (2, 1000), (2, 2), (3, 1000)])
def test_hotspots_equal_their_definition(spark, monkeypatch, dimensions, per_block):
    monkeypatch.setattr(hotspots, "PLACES_PER_BLOCK", per_block)
    draw = random.Random(dimensions)
    rows = []
    for i in range(500):
        # Chains of points, a crowd, repeated points and strays; two files with the same lines.
        centre = draw.choice([0.0, 0.0, 3.0, -7.0])
        x = [round(centre + draw.gauss(0, 0.6), 1) for _ in range(dimensions)]
        rows.append((f"f{i % 2}", i // 2, x))
    rows += [("f0", 1000 + i, [20.0 + i * 0.9] + [0.0] * (dimensions - 1)) for i in range(30)]
    got = find_hotspots(spark.createDataFrame(rows, SCHEMA), 0.95, 3).collect()
    assert {(r.file_name, r.line_no): (r.n_neighbors, r.is_core, r.hotspot) for r in got} == _by_definition(rows, 0.95, 3)


def test_no_points(spark):
    assert find_hotspots(spark.createDataFrame([], SCHEMA), 1.0, 3).count() == 0


def test_pickups_match_sql(spark, small_dir):
    assert_matches_sql(P.pickup_hotspots(spark, small_dir), P.PICKUP_HOTSPOTS_SQL, small_dir)


def test_work_grows_far_less_than_the_pairs():
    x = np.random.default_rng(1).random((32_000, 2))

    def compared(x):
        counts, n = np.zeros(len(x), int), 0
        for a, b, near in hotspots.near_blocks(x, x, 0.25):
            counts[a] += np.broadcast_to(near, (len(a), len(b))).sum(axis=1)
            n += near.size
        assert counts[:50].tolist() == (((x[:50, None] - x) ** 2).sum(axis=2) <= 0.0625).sum(axis=1).tolist()
        return n

    # Four times the places have sixteen times the pairs.
    assert compared(x) < 10 * compared(x[:8000])
