"""Ordered scans per key that never gather one key into one task.

Run-history queries need, for each run, values from the runs before it of the
same dataset: the previous row count, the running latest session start, the
earliest later arrival.  A window partitioned by dataset would send a dataset's
whole history to one task, so a dataset holding a third of all runs would be a
third of the job in one task.

Instead the rows are range-partitioned on (key, order): the range bounds come
from a sample of the whole sort key, so a hot key is spread over many
consecutive partitions.  The window then runs per (partition, key) piece, and
each piece that continues a key from earlier partitions takes a carry from
them.  The partitioned rows are checkpointed to the session's checkpoint
folder, which also cuts the lineage for executor loss.  Carries come from one summary row per partition boundary, so their
table is bounded by the partition count and is broadcast.

Supported scans (``how``):

* ``"lag"``        - the value at the previous row of the key (null for the first);
* ``"max_so_far"`` - max of the value over rows up to and including this one;
* ``"max_before"`` - max of the value over the rows strictly before this one;
* ``"min_before"`` - min of the value over the rows strictly before this one.

Order columns may be descending Columns; "before" follows the given order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapgate.sizing import broadcast_within

SCANS = ("lag", "max_so_far", "max_before", "min_before")


def ordered_scan(
    df: DataFrame,
    keys: list[str],
    order: list[Column | str],
    scans: list[tuple[str, str, str]],
    num_partitions: int | None = None,
) -> DataFrame:
    """Adds one column per ``(output, value_column, how)`` scan."""
    for _, _, how in scans:
        if how not in SCANS:
            raise ValueError(f"unknown scan {how!r}")
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]

    # Range bounds are sampled each time a plan runs; pin the partitioned rows
    # once (reliable checkpoint) so every use below sees the same partitions.
    ranged = (
        df.repartitionByRange(n, *[F.col(k) for k in keys], *order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint()
    )
    piece = Window.partitionBy("_pid", *keys).orderBy(*order_cols)
    before = piece.rowsBetween(Window.unboundedPreceding, -1)
    upto = piece.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = {"_r": F.row_number().over(piece), "_cnt": F.count(F.lit(1)).over(Window.partitionBy("_pid", *keys))}
    for out, value, how in scans:
        if how == "lag":
            within[f"_w_{out}"] = F.lag(value).over(piece)
        elif how == "max_so_far":
            within[f"_w_{out}"] = F.max(value).over(upto)
        elif how == "max_before":
            within[f"_w_{out}"] = F.max(value).over(before)
        else:
            within[f"_w_{out}"] = F.min(value).over(before)
    scanned = ranged.withColumns(within)

    # The last piece of every partition: what it hands on to later partitions.
    key_struct = F.struct(*[F.col(k) for k in keys])
    bounds = ranged.groupBy("_pid").agg(F.min(key_struct).alias("first"), F.max(key_struct).alias("last"))
    last_keys = bounds.select("_pid", *[F.col(f"last.{k}").alias(k) for k in keys])
    first_keys = bounds.select("_pid", *[F.col(f"first.{k}").alias(k) for k in keys])
    tail_values = {}
    for out, value, how in scans:
        if how == "lag":
            tail_values[out] = F.struct(F.col(value).alias("v"))
        elif how == "max_so_far":
            tail_values[out] = F.col(f"_w_{out}")
        elif how == "max_before":
            tail_values[out] = F.greatest(F.col(f"_w_{out}"), F.col(value))
        else:
            tail_values[out] = F.least(F.col(f"_w_{out}"), F.col(value))
    tails = (
        scanned.filter(F.col("_r") == F.col("_cnt"))
        .join(broadcast_within(last_keys, n), ["_pid", *keys], "left_semi")
        .select("_pid", *keys, *[v.alias(f"_t_{o}") for o, v in tail_values.items()], F.lit(1).alias("_tag"))
    )
    heads = first_keys.select("_pid", *keys, *[F.lit(None).alias(f"_t_{o}") for o in tail_values], F.lit(0).alias("_tag"))
    heads = heads.select(*[F.col(c).cast(tails.schema[c].dataType) for c in tails.columns])
    summary = heads.unionByName(tails)

    # Carry into the first piece of partition p: tails of earlier partitions, same key.
    across = Window.partitionBy(*keys).orderBy("_pid", "_tag").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = {}
    for out, value, how in scans:
        t = F.col(f"_t_{out}")
        if how == "lag":
            carried[f"_c_{out}"] = F.last(t, ignorenulls=True).over(across)["v"]
        elif how.startswith("max"):
            carried[f"_c_{out}"] = F.max(t).over(across)
        else:
            carried[f"_c_{out}"] = F.min(t).over(across)
    carries = summary.withColumns(carried).filter(F.col("_tag") == 0).select("_pid", *keys, *carried.keys())

    joined = scanned.join(broadcast_within(carries, n), ["_pid", *keys], "left")
    final = {}
    for out, value, how in scans:
        w, c = F.col(f"_w_{out}"), F.col(f"_c_{out}")
        if how == "lag":
            final[out] = F.when(F.col("_r") == 1, c).otherwise(w)
        elif how.startswith("max"):
            final[out] = F.greatest(w, c)
        else:
            final[out] = F.least(w, c)
    return joined.withColumns(final).select(*df.columns, *final.keys())
