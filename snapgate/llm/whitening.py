"""Whitening of embeddings from exact, bit-sliced cross-products.

Every component is put on a grid of whole numbers.  Each task shifts a
dimension's numbers to start at 0 and packs their binary digits across rows into
64-bit words: one bit plane per dimension and digit.  The product of two
dimensions summed over all rows is then the sum over their planes of the common
bits' count, weighted by both digits, and exact.  Tasks return one row of sums
per vector length; adding them up in Spark is exact too, whatever the order.  The
scatter matrix is centred as integers, so only its eigenvectors are floating-point.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgate.llm.ordering import settle

SCALE, OFFSET = 1024, 100_000  # grid = floor(SCALE * component) + OFFSET
LARGEST = 2.0**31  # components of a greater magnitude have no place on the grid
COMPONENTS = 8
NO_VARIANCE = 1e-12  # of the largest eigenvalue; below it a direction is constant
EXACT = "decimal(38,0)"
TOO_LONG = 10**38

ON_GRID = f"embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < {LARGEST}D)"


def to_grid(vectors) -> np.ndarray:
    """Rows of whole numbers (long) for vectors of one length."""
    return np.floor(SCALE * np.stack([np.asarray(v, dtype=np.float64) for v in vectors])).astype(np.int64) + OFFSET


def bit_planes(shifted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(planes, dimension, digit): the binary digits of non-negative numbers
    (rows x dimensions), packed across rows into 64-bit words, one plane a row.
    Planes without a set bit are left out."""
    digits = max(int(shifted.max(initial=0)).bit_length(), 1)
    padded = np.zeros((-(-len(shifted) // 64) * 64, shifted.shape[1]), dtype=np.int64)
    padded[: len(shifted)] = shifted
    columns = np.ascontiguousarray(padded.T)
    planes = np.stack([np.packbits((columns >> digit) & 1, axis=1).view(np.uint64) for digit in range(digits)], axis=1)
    dimension, digit = np.nonzero(planes.any(axis=2))
    return planes[dimension, digit], dimension, digit


def cross_products(grid: np.ndarray) -> tuple[list[int], list[int]]:
    """(sums, products) over the rows, exact: the sum of each dimension, and of
    the product of dimensions i <= j, row by row of the upper triangle."""
    rows, width = grid.shape
    least = grid.min(axis=0)
    planes, dimension, digit = bit_planes(grid - least)
    top = 2 * int(digit.max(initial=0)) + 1
    common = np.zeros((top, width, width), dtype=np.int64)  # by the sum of both digits
    for k in range(len(planes)):
        counts = np.bitwise_count(planes[k] & planes[k:]).sum(axis=1, dtype=np.int64)
        common[digit[k] + digit[k:], dimension[k], dimension[k:]] += counts
        # The other order of two planes of one dimension counts as well.
        own = np.flatnonzero(dimension[k + 1 :] == dimension[k]) + k + 1
        common[digit[k] + digit[own], dimension[k], dimension[k]] += counts[own - k]
    shifted = reduce(lambda total, s: total + common[s].astype(object) * (1 << s), range(top), np.zeros((width, width), dtype=object))
    low = least.astype(object)
    sums = grid.sum(axis=0).astype(object)
    # With y = x - low: sum(x x') = sum(y y') + low sum(x') + low' sum(x) - rows low low'.
    whole = shifted + np.outer(low, sums) + np.outer(sums, low) - rows * np.outer(low, low)
    return sums.tolist(), whole[np.triu_indices(width)].tolist()


def _scatter(vectors: DataFrame) -> dict[int, tuple[int, list[int], list[int]]]:
    """For each vector length: number of vectors, sums and products over all rows.

    Only these figures reach the driver, as many as a covariance matrix has."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, list] = {}
        for batch in batches:
            for width, own in batch.groupby(batch["embedding"].map(len))["embedding"]:
                figures = [len(own), *[np.array(f, dtype=object) for f in cross_products(to_grid(own))]]
                totals[width] = [a + b for a, b in zip(totals[width], figures)] if width in totals else figures
        for width, (n, sums, products) in totals.items():
            figures = [n, *sums.tolist(), *products.tolist()]
            yield pd.DataFrame({"width": width, "place": range(len(figures)), "figure": [Decimal(f) for f in figures]})

    parts = vectors.select("embedding").mapInPandas(partial, f"width int, place int, figure {EXACT}")
    found: dict[int, list[int]] = {}
    for row in parts.groupBy("width", "place").agg(F.sum("figure").alias("figure")).orderBy("width", "place").collect():
        found.setdefault(row["width"], []).append(int(row["figure"]))
    return {width: (f[0], f[1 : width + 1], f[width + 1 :]) for width, f in found.items()}


class Whitening:
    """Components of the vectors of one length, from their exact sums."""

    def __init__(self, n: int, sums: list[int], products: list[int], components: int):
        width = len(sums)
        self.n, self.low = n, np.array([s // n for s in sums], dtype=np.int64)
        self.rest = np.array([s % n for s in sums], dtype=np.int64)  # mean = low + rest / n
        covariance = np.zeros((width, width))
        for (i, j), product in zip(zip(*np.triu_indices(width)), products):
            covariance[i, j] = covariance[j, i] = (n * product - sums[i] * sums[j]) / (n * n)
        values, vectors = np.linalg.eigh(covariance)
        values, vectors = values[::-1], vectors[:, ::-1]
        able = np.flatnonzero(values > NO_VARIANCE * max(values[0], NO_VARIANCE))[:components]
        self.axes = vectors[:, able] / np.sqrt(values[able])
        self.explained = (values[able] / np.trace(covariance)).tolist() if len(able) else []

    def whiten(self, grid: np.ndarray) -> np.ndarray:
        return ((grid - self.low) - self.rest / self.n) @ self.axes

    def deviations(self, grid: np.ndarray) -> list[int]:
        """Each row's sum over dimensions of (n * x - sum)^2, exact."""
        y, n = grid - self.low, self.n
        peak = int(np.abs(y).max(initial=1))
        if peak * max(peak, n) * len(self.low) >= 2**63:
            y = y.astype(object)
        squares, crossed, fixed = (y * y).sum(axis=1), (y * self.rest).sum(axis=1), sum(r * r for r in self.rest.tolist())
        return [n * n * int(s) - 2 * n * int(c) + fixed for s, c in zip(squares, crossed)]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vectors`` (vec_id, embedding: array of numbers) to ``vec_id, component,
    n, deviation, whitened, explained, identity_error``, one row per vector and
    component, numbered from 1 by falling variance.

    All vectors are fitted, repeated ones as often as they occur.  ``whitened``
    is the vector's centred place on the component over the component's standard
    deviation, ``explained`` the component's share of all variance, ``deviation``
    (decimal; null beyond 38 digits) the sum over dimensions of (n * x - sum)^2
    of the grid numbers x.  ``identity_error`` is measured on the output: the
    largest difference between its covariance matrix and the identity.

    Vectors that are null or hold a null, a value that is not finite or one of a
    magnitude of 2^31 or more are left out.  Vectors of different lengths are
    spaces of their own.  Directions without variance have no component, so a
    single vector, equal vectors and empty ones give no rows.
    """
    spark = vectors.sparkSession
    usable = vectors.select("vec_id", "embedding").filter(ON_GRID).filter("size(embedding) > 0")
    models = {width: Whitening(*figures, components) for width, figures in _scatter(usable).items()}
    kinds = f"deviation {EXACT}, whitened array<double>"

    @F.pandas_udf(kinds)
    def place(column: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"deviation": None, "whitened": None}, index=column.index, dtype=object)
        for width, own in column.groupby(column.map(len)):
            model, grid = models[width], to_grid(own)
            out.loc[own.index, "deviation"] = pd.Series(
                [Decimal(d) if d < TOO_LONG else None for d in model.deviations(grid)], index=own.index, dtype=object
            )
            out.loc[own.index, "whitened"] = pd.Series(list(model.whiten(grid)), index=own.index, dtype=object)
        return out

    placed = settle(usable.select("vec_id", F.size("embedding").alias("width"), place("embedding").alias("at")), "whitened")
    # A few figures for each vector length, however many vectors there are.
    figures = [
        (width, model.n, model.explained, _identity_error(placed.filter(F.col("width") == width), len(model.explained)))
        for width, model in models.items()
        if model.explained
    ]
    fitted = spark.createDataFrame(figures, "width int, n long, explained array<double>, identity_error double")
    return (
        placed.join(F.broadcast(fitted), "width")
        .select("vec_id", "n", "at.deviation", "explained", "identity_error", F.posexplode("at.whitened").alias("at", "whitened"))
        .select(
            "vec_id",
            (F.col("at") + 1).alias("component"),
            "n",
            "deviation",
            "whitened",
            F.col("explained")[F.col("at")].alias("explained"),
            "identity_error",
        )
    )


def _identity_error(placed: DataFrame, components: int) -> float:
    value = F.col("at.whitened")
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    measured = placed.agg(*[F.covar_pop(value[i], value[j]) for i, j in pairs]).first()
    return max(abs(c - (i == j)) for c, (i, j) in zip(measured, pairs))
