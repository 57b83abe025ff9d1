"""Whitening and clustering of vectors against plain Python on small invented rows."""

from __future__ import annotations

import hashlib
import math
from fractions import Fraction

import numpy as np
import pytest

from snapgate.llm import clustering, whitening

SCHEMA = "vec_id long, embedding array<float>"
UNUSABLE = [(900, None), (901, [0.5, None, 0.5, 0.5]), (902, [float("nan")] * 4), (903, [float("inf"), 0.0, 0.0, 0.0])]


def _rows(n: int, width: int = 4) -> list[tuple]:
    rng = np.random.default_rng(5)
    spread = rng.normal(size=(width, width))
    vectors = (rng.normal(size=(n, width)) @ spread).astype(np.float32).tolist()
    return [(i, v) for i, v in enumerate(vectors)] + [(0, vectors[0]), (None, vectors[1])]


def test_cross_products_are_exact_for_wide_numbers():
    grid = np.random.default_rng(1).integers(-(2**41), 2**41, (130, 3))
    sums, products = whitening.cross_products(grid)
    columns = [[int(x) for x in grid[:, i]] for i in range(3)]
    assert sums == [sum(c) for c in columns]
    assert products == [sum(a * b for a, b in zip(columns[i], columns[j])) for i in range(3) for j in range(i, 3)]


def test_whitening_equals_exact_arithmetic(spark):
    rows = _rows(150)
    found = whitening.whiten(spark.createDataFrame(rows + UNUSABLE, SCHEMA).repartition(3), components=3).collect()
    x = [[math.floor(1024 * c) + 100_000 for c in v] for _, v in rows]
    n, sums = len(x), [sum(column) for column in zip(*x)]
    covariance = np.array(
        [[float(Fraction(sum((n * r[i] - sums[i]) * (n * r[j] - sums[j]) for r in x), n**3)) for j in range(4)] for i in range(4)]
    )
    values, axes = np.linalg.eigh(covariance)
    deviations = sorted(sum((n * c - s) ** 2 for c, s in zip(r, sums)) for r in x)
    assert len(found) == 3 * n and {r["n"] for r in found} == {n}
    for component in (1, 2, 3):
        own = [r for r in found if r["component"] == component]
        assert sorted(int(r["deviation"]) for r in own) == deviations
        assert own[0]["explained"] == pytest.approx(values[-component] / covariance.trace())
        wanted = {i: (np.array(r) - np.array(sums) / n) @ axes[:, -component] / math.sqrt(values[-component]) for (i, _), r in zip(rows, x)}
        sign = math.copysign(1, own[0]["whitened"] * wanted[own[0]["vec_id"]])
        assert all(r["whitened"] == pytest.approx(sign * wanted[r["vec_id"]], abs=1e-9) for r in own)
    assert found[0]["identity_error"] < 1e-9


def test_whitening_of_odd_tables(spark):
    def count(rows):
        return whitening.whiten(spark.createDataFrame(rows, SCHEMA)).count()

    assert count([]) == 0
    assert count([(1, [1.0, 2.0])]) == 0
    assert count([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [])]) == 0
    # One direction varies; the other length is a space of its own.
    assert count([(1, [1.0, 2.0]), (2, [1.0, 3.0]), (3, [1.0]), (4, [2.0]), (5, [3.0])]) == 2 + 3
    assert count([(1, [2.0**30, 1.0]), (2, [-(2.0**30), 1.0]), (3, [0.0, 2.0])]) == 3


def _plain_clusters(rows, clusters, rounds, width):
    points = {i: [math.floor(256 * c) for c in v] for i, v in rows}
    order = sorted(points, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = [points[i] for i in order[:clusters]]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        own = {i: nearest(p)[1] for i, p in points.items()}
        for k in range(len(centroids)):
            members = [points[i] for i in own if own[i] == k]
            if members:
                centroids[k] = [sum(column) // len(members) for column in zip(*members)]
    return {i: (k, d, centroids[k]) for i, p in points.items() for d, k in [nearest(p)]}


@pytest.mark.parametrize("clusters", [1, 7, 500])
def test_clusters_equal_plain_search(spark, clusters):
    rows = [row for row in _rows(200, width=3) if row[0] is not None][:-1]
    rows += [(1000 + i, rows[i][1]) for i in range(20)]  # equal vectors
    table = spark.createDataFrame(rows + UNUSABLE + [(904, [1.0, 2.0]), (905, [3e38, 0.0, 0.0])], SCHEMA).repartition(3)
    found = clustering.cluster_vectors(table, clusters, rounds=3, width=3).collect()
    wanted = _plain_clusters(rows, clusters, 3, 3)
    assert {r["vec_id"]: (r["cluster"], r["distance"], r["centroid"]) for r in found} == wanted
    assert len(found) == len(rows)
    assert {r["inertia"] for r in found} == {sum(d for _, d, _ in wanted.values())}
    for r in found:
        assert r["cluster_inertia"] == sum(d for k, d, _ in wanted.values() if k == r["cluster"])


def test_clustering_an_empty_table_and_null_ids(spark):
    assert clustering.cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = spark.createDataFrame([(None, [1.0, 1.0]), (1, [0.0, 0.0]), (1, [0.0, 0.0])], SCHEMA)
    found = clustering.cluster_vectors(rows, clusters=2, width=2).collect()
    # Both centroids start at the vector that has an id; the first takes all, then moves to the other vector.
    assert sorted((r["vec_id"] or 0, r["cluster"], r["distance"]) for r in found) == [(0, 0, 0), (1, 1, 0), (1, 1, 0)]


def test_bounds_rule_out_far_centroids_and_never_the_nearest():
    rng = np.random.default_rng(2)
    centres = rng.integers(-4000, 4000, (30, 8))
    points = np.repeat(centres, 40, axis=0) + rng.integers(-30, 30, (1200, 8))
    pivots = clustering.choose_pivots(centres)
    cluster, distance, measured = clustering.NearestCentroid(centres, pivots).find(points, clustering.pivot_distances(points, pivots))
    every = ((points[:, None, :] - centres) ** 2).sum(axis=2)
    assert (cluster == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert measured < every.size / 5
