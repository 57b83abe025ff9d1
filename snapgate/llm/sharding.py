"""Sharding by Hilbert-curve order.

Each document is a point in a grid of several metadata dimensions, cut so that
every level holds about as many documents.  The Hilbert curve visits the grid's
cells so that neighbours on the curve are neighbours in the grid; sorting by the
curve and cutting the order into runs of equal length gives shards that are
narrow in every dimension, so a filter on any of them skips most files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapgate.llm.ordering import with_rank
from snapgate.sizing import bounded_broadcast

BITS = 4  # 16 levels in each dimension

# The place of a cell on the Hilbert curve, after J. Skilling, "Programming the
# Hilbert curve" (2004): undo the curve's turns from the highest bit down, then
# read the bits of all dimensions in turn as one Gray code.
HILBERT = """
aggregate(
  sequence(0, {bits} * {dims} - 1),
  array({levels}),
  (x, step) -> transform(
    array(named_struct('bit', shiftleft(1, {bits} - 1 - step div {dims}), 'dim', step % {dims})),
    p -> if((x[p.dim] & p.bit) <> 0,
      transform(x, (v, k) -> if(k = 0, v ^ (p.bit - 1), v)),
      transform(x, (v, k) -> if(p.dim > 0 AND k IN (0, p.dim), v ^ ((x[0] ^ x[p.dim]) & (p.bit - 1)), v))))[0],
  x -> aggregate(
    sequence(0, {bits} * {dims} - 1),
    named_struct('index', 0L, 'last', 0),
    (h, step) -> transform(
      array(h.last ^ (shiftright(x[cast(step % {dims} AS int)], cast({bits} - 1 - step div {dims} AS int)) & 1)),
      bit -> named_struct('index', h.index * 2 + bit, 'last', bit))[0],
    h -> h.index))
"""


def hilbert_index(levels: list[str], bits: int = BITS) -> Column:
    """The place (long) on the curve of the cell with these levels (int columns, 0 to 2**bits - 1)."""
    return F.expr(HILBERT.format(levels=", ".join(levels), dims=len(levels), bits=bits))


def _numbered(docs: DataFrame, name: str, number: str) -> DataFrame:
    """Adds ``number``: the column as a double in the same order; of a string, the
    rank of its whole value among the distinct ones."""
    if not isinstance(docs.schema[name].dataType, T.StringType):
        return docs.withColumn(number, F.col(name).cast("double"))
    values = docs.select(F.col(name).alias("_value")).filter("_value IS NOT NULL").distinct()
    ranks = with_rank(values, ["_value"], "_nth").select("_value", F.col("_nth").cast("double").alias(number))
    return docs.join(bounded_broadcast(ranks), F.col(name) == F.col("_value"), "left").drop("_value")


def shard_by_curve(
    docs: DataFrame, dimensions: list[str], ties: list, shards: int, shard: str = "shard", slot: str = "slot"
) -> DataFrame:
    """Adds ``shard`` (int) and ``slot`` (long, the row's place in its shard, gapless from 0).

    ``dimensions`` are number or string columns; a null counts as the lowest
    level.  Rows of one cell are ordered by ``ties``, which should end in a
    nearly unique column.  Shards differ by at most one row, whatever cells or
    values are frequent; with fewer rows than shards some are left out.
    """
    numbered, numbers = docs, [f"_number_{i}" for i in range(len(dimensions))]
    for name, number in zip(dimensions, numbers, strict=True):
        numbered = _numbered(numbered, name, number)
    steps = [k / (1 << BITS) for k in range(1, 1 << BITS)]
    cuts = numbered.agg(F.count(F.lit(1)), *[F.percentile_approx(c, steps) for c in numbers]).first()
    total, names = cuts[0], [f"_level_{i}" for i in range(len(dimensions))]
    levels = {}
    for level, number, marks in zip(names, numbers, cuts[1:], strict=True):
        above = [F.when(F.col(number) > mark, 1).otherwise(0) for mark in marks or []]
        levels[level] = sum(above, F.lit(0))
    placed = numbered.withColumns(levels).withColumn("_curve", hilbert_index(names)).drop(*names, *numbers)
    ranked = with_rank(placed, ["_curve", *ties], "_rank")
    number = F.expr(f"_rank * {shards} div {max(total, 1)}")
    first = F.expr(f"({shard} * {total}L + {shards - 1}) div {shards}")
    return (
        ranked.withColumn(shard, number.cast("int"))
        .withColumn(slot, F.col("_rank") - first)
        .select(*docs.columns, shard, slot)
    )


def write_shards(sharded: DataFrame, folder: str, shard: str = "shard", slot: str = "slot") -> None:
    """Writes one folder per shard below ``folder``, rows in slot order, so that
    the value ranges in the files' footers stay narrow."""
    ordered = sharded.repartitionByRange(shard, slot).sortWithinPartitions(shard, slot)
    ordered.write.partitionBy(shard).parquet(folder)
