"""Comparing tables of any columns with their copies, through a tree of hashes.

Rows are dealt into buckets by a hash of their content.  Per bucket, both sides'
numbers of rows and sums of two independent row hashes are added up in one scan
without moving the rows.  Buckets whose figures agree hold the same rows on both
sides; only the rows of the others are shuffled and compared whole.  So a large
table with few changes costs little more than reading it, and one that changed
throughout costs a full comparison.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgate.functions.canonical import comparable_rows, hash_of_row

BUCKETS = 65_536


def _both_sides(source: DataFrame, target: DataFrame, buckets: int) -> DataFrame:
    """All rows of both tables in comparable form, with ``side`` (1 source, -1 target), ``bucket`` and two hashes."""
    side = "s" * (1 + max(map(len, [*source.columns, *target.columns])))  # longer than any column's name
    rows = source.withColumn(side, F.lit(1)).unionByName(target.withColumn(side, F.lit(-1)), allowMissingColumns=True)
    plain = comparable_rows(rows.select(*[F.col(f"`{c}`") for c in rows.columns if c != side], side))
    *values, last = plain.columns
    return plain.select(
        *values,
        F.col(last).alias("side"),
        hash_of_row(plain.select(*values), 1).alias("hash"),
        hash_of_row(plain.select(*values), 2).alias("other_hash"),
    ).withColumn("bucket", F.pmod("hash", F.lit(buckets)).cast("int"))


def compare_table(source: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """One row: ``source_rows, target_rows, source_only, target_only``.

    Rows compare on all columns, as multisets: ``source_only`` and
    ``target_only`` count the copies beyond those of the other side.  Columns
    match by name whatever their order; one that only one side has is null on the
    other.  Columns of one name need types that a union can bring together.
    """
    rows = _both_sides(source, target, buckets)
    exact = "decimal(38,0)"
    tree = (
        rows.groupBy("bucket")
        .agg(
            F.count_if(F.col("side") == 1).alias("source_rows"),
            F.count_if(F.col("side") == -1).alias("target_rows"),
            F.sum(F.col("hash").cast(exact) * F.col("side")).alias("hashes"),
            F.sum(F.col("other_hash").cast(exact) * F.col("side")).alias("other_hashes"),
        )
        .checkpoint()
    )
    differing = tree.filter("source_rows <> target_rows OR hashes <> 0 OR other_hashes <> 0").select("bucket")
    # As many rows as there are buckets at most.
    compared = rows.join(F.broadcast(differing), "bucket", "left_semi")
    values = [c for c in rows.columns if c not in ("side", "hash", "other_hash", "bucket")]
    beyond = compared.groupBy(*values).agg(F.sum("side").alias("net")).agg(
        F.coalesce(F.sum(F.greatest("net", F.lit(0))), F.lit(0)).alias("source_only"),
        F.coalesce(F.sum(F.greatest(-F.col("net"), F.lit(0))), F.lit(0)).alias("target_only"),
    )
    counts = tree.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("source_rows", "target_rows")])
    return counts.join(F.broadcast(beyond))


def compare_tables(pairs: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """One row per named pair (source, target): its counts and whether it changed."""
    changed = (F.col("source_only") + F.col("target_only")) > 0
    found = [
        compare_table(source, target).select(F.lit(name).alias("table_name"), "*", changed.alias("changed"))
        for name, (source, target) in pairs.items()
    ]
    return reduce(DataFrame.unionByName, found)
