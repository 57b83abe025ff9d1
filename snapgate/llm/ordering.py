"""Ranks and running sums over a whole table without sending it through one task.

Rows are range-partitioned on the sort columns and sorted within their
partition, so a row's global rank is its place in its partition plus the rows of
all earlier partitions.  Only one number per partition is ever gathered.  The
ordered rows are written once to the shared work folder: range bounds come from
a sample, and every later use must see the same partitions, also after an
executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapgate.session import scratch_folder

ROW_BITS = 33  # monotonically_increasing_id keeps the partition above these bits


def settle(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` to a fresh folder below the shared checkpoint folder and reads it back."""
    folder = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def with_rank(df: DataFrame, order: list, rank: str) -> DataFrame:
    """Adds ``rank``: the row's place (long, from 0, gapless) in the order.

    Rows that tie in every sort column take consecutive ranks in no set order.
    Only the later sort columns spread the rows of a common first value over
    tasks, so end the order with a nearly unique column.
    """
    placed = _placed(df, order, rank)
    in_part = F.col(rank).bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return _add_earlier_parts(placed, rank, F.count(F.lit(1)), in_part).select(*df.columns, rank)


def with_total_before(df: DataFrame, order: list, value: str, total: str) -> DataFrame:
    """Adds ``total``: the sum of ``value`` (long) over all rows earlier in the order."""
    placed = _placed(df, order, "_at")
    earlier = Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    in_part = F.coalesce(F.sum(value).over(earlier), F.lit(0))
    summed = placed.withColumn("_part", F.shiftright("_at", ROW_BITS)).withColumn(total, in_part)
    return _add_earlier_parts(summed.drop("_part"), "_at", F.sum(value), F.col(total), total).select(*df.columns, total)


def with_file_place(df: DataFrame, place: str) -> DataFrame:
    """Adds ``place``: the row's place (long, from 0, gapless) in the Parquet files of one write that ``df`` reads.

    Spark reads files in an order of its own, so only this tells the written order.
    """
    before = Window.orderBy(F.length("_file"), "_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        df.groupBy(F.col("_metadata.file_name").alias("_file"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    rows = df.select(*df.columns, F.col("_metadata.file_name").alias("_name"), F.col("_metadata.row_index").alias("_row"))
    # One row per file, however many rows the table has.
    placed = rows.join(F.broadcast(starts), F.col("_name") == F.col("_file"))
    return placed.withColumn(place, F.col("_start") + F.col("_row")).select(*df.columns, place)


def _placed(df: DataFrame, order: list, at: str) -> DataFrame:
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return settle(ordered.withColumn(at, F.monotonically_increasing_id()), "ordered")


def _add_earlier_parts(df: DataFrame, at: str, amount: Column, in_part: Column, out: str | None = None) -> DataFrame:
    """``out`` = ``in_part`` plus ``amount`` over all partitions before the row's own."""
    part = F.shiftright(at, ROW_BITS)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        df.groupBy(part.alias("_part"))
        .agg(amount.alias("_amount"))
        .select("_part", F.coalesce(F.sum("_amount").over(before), F.lit(0)).alias("_start"))
    )
    # One row per partition, however many rows the table has.
    return df.join(F.broadcast(starts), part == F.col("_part")).withColumn(out or at, F.col("_start") + in_part)
