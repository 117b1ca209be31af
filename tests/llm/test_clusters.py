"""Centroid clusters against a plain version with Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from trilha.llm.centroid_clusters import centroid_clusters
from trilha.llm.vantage_tree import LARGEST_COMPONENT, VantageTree, squared_distances

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows: list[tuple], clusters: int, rounds: int, size: int) -> dict[int, tuple]:
    kept = {i: [math.floor(1024 * x) for x in v] for i, v, _ in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)}
    centroids = [kept[i] for i in sorted(kept, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:clusters]]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for i, v in kept.items()}

    for _ in range(rounds):
        nearest = assign()
        for n in range(len(centroids)):
            if members := [kept[i] for i, (_, own) in nearest.items() if own == n]:
                centroids[n] = [sum(column) // len(members) for column in zip(*members)]
    nearest = assign()
    return {
        i: (n, d, sum(e for e, m in nearest.values() if m == n), sum(e for e, _ in nearest.values()), hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest())
        for i, (d, n) in nearest.items()
    }


@pytest.mark.parametrize("clusters, steps", [(8, 3), (30, 400)])
def test_clusters_match_plain_version(spark, clusters, steps):
    chosen, size = random.Random(clusters), 6
    rows = [(i * 5, [float(np.float32(chosen.randrange(-steps, steps) / 64)) for _ in range(size)], "x") for i in range(400)]
    rows += [(3001 + i, rows[7][1], None) for i in range(60)]  # a common vector
    odd = [None, [], [0.0] * 5, [0.0] * 5 + [None], [0.0] * 5 + [math.nan], [math.inf] + [0.0] * 5]
    rows += [(9001 + i, v, "x") for i, v in enumerate(odd)]
    found = centroid_clusters(spark.createDataFrame(rows, SCHEMA).repartition(5), clusters=clusters, rounds=4, size=size).collect()
    assert {r.vec_id: tuple(r)[1:] for r in found} == plain_clusters(rows, clusters, 4, size) and len(found) == 460


def test_few_or_no_vectors(spark):
    rows = [(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x"), (3, [5.0, -2.0], "x")]
    assert centroid_clusters(spark.createDataFrame([], SCHEMA)).count() == 0
    found = centroid_clusters(spark.createDataFrame(rows, SCHEMA), size=2).collect()
    assert {r.vec_id: tuple(r)[1:] for r in found} == plain_clusters(rows, 8, 10, 2)


@pytest.mark.parametrize("count", [1, 2, 3, 9, 200])
def test_tree_finds_the_nearest_of_large_and_equal_centroids(count):
    chosen = np.random.default_rng(count)
    for top in (2, 1000, LARGEST_COMPONENT):
        centroids, points = chosen.integers(-top, top, (count, 64)), chosen.integers(-top, top, (300, 64))
        points[:count] = centroids[: len(points)]
        which, distance = VantageTree(centroids).nearest(points)
        every = np.stack([squared_distances(points, c) for c in centroids])
        assert (distance == every.min(axis=0)).all() and (which == every.argmin(axis=0)).all()
