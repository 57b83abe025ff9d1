"""K-means clustering with exact assignments, sped up by Ptolemaic pivots.

For a vector q, a centroid c and two fixed pivots s and t, Ptolemy's inequality
gives a lower bound of the distance that needs no look at q itself:

    d(q, c) * d(s, t) >= |d(q, s) * d(c, t) - d(q, t) * d(c, s)|

The vectors' distances to the pivots are computed once and stored beside them.
In each round only centroids whose bound does not exceed the distance to the most
promising one are measured, in whole numbers, so the nearest centroid is exact.

Each round is one scan of the stored vectors.  Tasks return a row of sums for
each centroid, and only the centroids pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgate.llm.ordering import settle

SCALE = 256  # grid = floor(SCALE * component)
LARGEST = 2.0**18  # components of a greater magnitude would overflow a squared distance
PIVOTS = 6
BATCH = 2048  # vectors bounded at a time
ROUNDING = 16 * np.finfo(np.float64).eps  # of the products in a bound, roots included


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact, for rows of whole numbers (long) or one row against many."""
    return ((a - b) ** 2).sum(axis=1)


def choose_pivots(points: np.ndarray, wanted: int = PIVOTS) -> np.ndarray:
    """Up to ``wanted`` different points, each far from those before it."""
    chosen = [0] if len(points) else []
    away = squared_distances(points, points[0]) if len(points) else np.zeros(0)
    while len(chosen) < wanted and away.max(initial=0) > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, squared_distances(points, points[chosen[-1]]))
    return points[chosen]


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([squared_distances(points, p) for p in pivots], axis=1).astype(np.float64))


class NearestCentroid:
    """Finds the nearest of ``centroids`` (ties: the first) by pivot bounds."""

    def __init__(self, centroids: np.ndarray, pivots: np.ndarray):
        self.centroids = centroids
        self.away = pivot_distances(centroids, pivots)
        apart = pivot_distances(pivots, pivots)
        self.pairs = [(s, t, apart[s, t]) for s, t in combinations(range(len(pivots)), 2)]

    def bounds(self, away: np.ndarray) -> np.ndarray:
        """For each vector (by its pivot distances) and centroid a distance that it has at least."""
        best = np.zeros((len(away), len(self.centroids)))
        for s, t, apart in self.pairs:
            one, other = np.outer(away[:, s], self.away[:, t]), np.outer(away[:, t], self.away[:, s])
            np.maximum(best, (np.abs(one - other) - ROUNDING * (one + other)) / apart, out=best)
        return best * (1 - ROUNDING)

    def find(self, points: np.ndarray, away: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """(centroid, squared distance, number of distances measured) of the points."""
        cluster, distance, measured = np.zeros(len(points), dtype=np.int64), np.zeros(len(points), dtype=np.int64), 0
        for start in range(0, len(points), BATCH):
            own, bound = points[start : start + BATCH], self.bounds(away[start : start + BATCH])
            first = bound.argmin(axis=1)
            nearest, at = squared_distances(own, self.centroids[first]), first
            may_win = bound <= np.sqrt(nearest.astype(np.float64))[:, None] * (1 + ROUNDING)
            may_win[np.arange(len(own)), first] = False
            measured += len(own) + int(may_win.sum())
            for c in np.flatnonzero(may_win.any(axis=0)):
                rows = np.flatnonzero(may_win[:, c])
                found = squared_distances(own[rows], self.centroids[c])
                closer = (found < nearest[rows]) | ((found == nearest[rows]) & (c < at[rows]))
                nearest[rows[closer]], at[rows[closer]] = found[closer], c
            cluster[start : start + BATCH], distance[start : start + BATCH] = at, nearest
        return cluster, distance, measured


def _matrix(column: pd.Series, kind) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(kind, copy=False)


def _totals(points: DataFrame, nearest: NearestCentroid, width: int) -> dict[int, tuple[int, list[int]]]:
    """Number and componentwise sums of each centroid's vectors."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = np.zeros((len(nearest.centroids), width), dtype=np.int64), np.zeros(len(nearest.centroids), dtype=np.int64)
        for batch in batches:
            own = _matrix(batch["point"], np.int64)
            cluster, _, _ = nearest.find(own, _matrix(batch["away"], np.float64))
            np.add.at(sums, cluster, own)
            counts += np.bincount(cluster, minlength=len(counts))
        used = np.flatnonzero(counts)
        if len(used):
            yield pd.DataFrame({"cluster": used, "n": counts[used], "sums": list(sums[used])})

    parts = points.select("point", "away").mapInPandas(partial, "cluster int, n long, sums array<long>")
    # Sums of whole numbers do not depend on the order of the tasks.
    added = parts.groupBy("cluster").agg(F.sum("n").alias("n"), *[F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(width)])
    return {row["cluster"]: (row["n"], [int(s) for s in row[2:]]) for row in added.collect()}


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, width: int = 64, seed: str = "2") -> DataFrame:
    """``vectors`` (vec_id, embedding: array of numbers) to ``vec_id, cluster,
    distance, cluster_inertia, inertia, centroid``, one row per vector.

    Components are put on a grid of whole numbers and everything is exact from
    there.  The first centroids are the vectors whose ``<seed>:<vec_id>`` has the
    smallest SHA-256 (ties: the smaller vector; null ids last).  Each round gives
    every vector to the nearest centroid, the smaller number among equals, and
    moves each centroid that has vectors to the floor of their mean.  ``distance``
    is squared; inertia is its sum over the cluster and over all vectors.

    Vectors are left out if they are null, have not exactly ``width`` components,
    or hold a null, a value that is not finite or one of a magnitude of 2^18 or
    more.  With fewer vectors than clusters each starts a cluster; equal vectors
    all join the first of theirs.  An empty table stays empty.
    """
    spark = vectors.sparkSession
    usable = f"size(embedding) = {width} AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < {LARGEST}D)"
    grid = F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")).cast("long"))
    points = vectors.select("vec_id", "embedding").filter(usable).select("vec_id", grid.alias("point"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(drawn.asc_nulls_last(), "point").limit(clusters).select("point").collect()
    centroids = np.array([row["point"] for row in first], dtype=np.int64).reshape(-1, width)
    pivots = choose_pivots(centroids)

    @F.pandas_udf("array<double>")
    def to_pivots(column: pd.Series) -> pd.Series:
        return pd.Series(list(pivot_distances(_matrix(column, np.int64), pivots)), index=column.index, dtype=object)

    points = settle(points.withColumn("away", to_pivots("point")), "points")
    for _ in range(rounds if len(centroids) else 0):
        moved = centroids.copy()
        for cluster, (n, sums) in _totals(points, NearestCentroid(centroids, pivots), width).items():
            moved[cluster] = [s // n for s in sums]
        centroids = moved
    nearest = NearestCentroid(centroids, pivots) if len(centroids) else None

    @F.pandas_udf("cluster int, distance long")
    def assign(point: pd.Series, away: pd.Series) -> pd.DataFrame:
        cluster, distance, _ = nearest.find(_matrix(point, np.int64), _matrix(away, np.float64))
        return pd.DataFrame({"cluster": cluster, "distance": distance})

    found = settle(points.select("vec_id", assign("point", "away").alias("at")).select("vec_id", "at.*"), "clusters")
    inertia = {row["cluster"]: row["inertia"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    # One row per cluster, however many vectors there are.
    figures = [(c, inertia[c], sum(inertia.values()), centroids[c].tolist()) for c in sorted(inertia)]
    described = spark.createDataFrame(figures, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
