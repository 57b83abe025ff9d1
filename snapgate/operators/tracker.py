"""The tracker: one row per dataset with its latest run facts and the date its
data last changed.

Run facts are folded per dataset key (lower-cased owner and table) with
aggregates that are associative and idempotent: the newest run by (recorded,
dag_run_id, try_number) and the latest change time.  So replaying runs, late
runs and any split of the log into batches give the same tracker, and the fold
combines map-side, so a dataset with a large share of runs costs no more than
its scan.

A tracker that is kept current by many small batches lies in hash buckets
(``tracker_table``), so that a batch rewrites only the buckets it changes.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgate.operators.sequence import ordered_scan
from snapgate.sizing import bounded_broadcast
from snapgate.sources.keyed import KeyedTable

TRACKER_COLUMNS = ("table_owner", "table_name", "xmin_num", "status", "row_count", "recorded", "data_last_updated")
FINISHED = "finished"


def usable_runs(run_log: DataFrame) -> DataFrame:
    """Runs with both facts, keyed by lower-cased owner and table."""
    return run_log.filter(F.col("xmin_num").isNotNull() & F.col("row_count").isNotNull()).select(
        F.lower("table_owner").alias("table_owner"),
        F.lower("table_name").alias("table_name"),
        "dag_run_id",
        "try_number",
        "tables_different",
        "xmin_num",
        "row_count",
        "recorded",
    )


def fold_runs(runs: DataFrame) -> DataFrame:
    """Per key: the newest run's facts and the latest recorded change."""
    order = F.struct("recorded", "dag_run_id", "try_number", "xmin_num", "row_count")
    newest = F.max_by(F.struct("xmin_num", "row_count", "recorded"), order)
    changed_at = F.max(F.when(F.coalesce("tables_different", F.lit(False)), F.col("recorded")))
    return (
        runs.groupBy("table_owner", "table_name")
        .agg(newest.alias("n"), changed_at.alias("last_changed"))
        .select(
            "table_owner",
            "table_name",
            F.col("n.xmin_num").alias("run_xmin"),
            F.col("n.row_count").alias("run_rows"),
            F.col("n.recorded").alias("run_recorded"),
            "last_changed",
        )
    )


def merge_folded(tracker: DataFrame, folded: DataFrame) -> DataFrame:
    """Apply folded runs to the stored tracker (exact keys).  The stored facts are
    replaced when there is no stored row or the newest run is not older; the
    change date only moves forward."""
    stored = tracker.select(*TRACKER_COLUMNS).dropDuplicates(["table_owner", "table_name"]).withColumn("_s", F.lit(True))
    j = stored.join(folded, ["table_owner", "table_name"], "full")
    take = F.col("run_recorded").isNotNull() & (F.col("_s").isNull() | (F.col("run_recorded") >= F.col("recorded")))
    return j.select(
        "table_owner",
        "table_name",
        F.when(take, F.col("run_xmin")).otherwise(F.col("xmin_num")).alias("xmin_num"),
        F.when(take, F.lit(FINISHED)).otherwise(F.col("status")).alias("status"),
        F.when(take, F.col("run_rows")).otherwise(F.col("row_count")).alias("row_count"),
        F.when(take, F.col("run_recorded")).otherwise(F.col("recorded")).alias("recorded"),
        F.greatest("data_last_updated", "last_changed").alias("data_last_updated"),
    )


def tracker_upsert(tracker: DataFrame, run_log: DataFrame) -> DataFrame:
    """The new tracker: one row per stored row and per new dataset key."""
    return merge_folded(tracker, fold_runs(usable_runs(run_log)))


def tracker_table(spark: SparkSession, path: str, stored: DataFrame) -> KeyedTable:
    """The bucketed tracker at ``path``, which starts with the rows of ``stored``."""
    start = stored.select(*TRACKER_COLUMNS)
    table = KeyedTable(spark, path, ["table_owner", "table_name"], start.schema)
    if table.index.current_version() is None:
        table.update(start, lambda _: start.dropDuplicates(table.keys))
    return table


def upsert_buckets(table: KeyedTable, run_log: DataFrame, properties: dict | None = None) -> int:
    """Fold the runs into the buckets that hold their datasets; the number of buckets written."""
    runs = usable_runs(run_log)
    return table.update(runs, lambda stored: merge_folded(stored, fold_runs(runs)), properties)


def in_window(run_log: DataFrame, from_ts, to_ts) -> DataFrame:
    """Runs that arrived in (from_ts, to_ts] by ``ingested_at``; None is unbounded."""
    cond = F.lit(True)
    if from_ts is not None:
        cond = cond & (F.col("ingested_at") > F.lit(from_ts).cast("timestamp"))
    if to_ts is not None:
        cond = cond & (F.col("ingested_at") <= F.lit(to_ts).cast("timestamp"))
    return run_log.filter(cond)


def tracker_history(tracker: DataFrame, run_log: DataFrame) -> DataFrame:
    """Each run in order of arrival, with its dataset's tracker row before and after it.

    The tracker row after a run is the stored one with all runs up to it folded
    in.  Both parts of that fold are running maxima (the newest run's facts, the
    latest change), so a dataset with a long history is scanned in pieces."""
    keys = ["table_owner", "table_name"]
    facts = ("xmin_num", "status", "row_count", "recorded", "data_last_updated")
    usable = F.col("xmin_num").isNotNull() & F.col("row_count").isNotNull()
    newest = F.struct("recorded", "dag_run_id", "try_number", "xmin_num", "row_count")
    runs = run_log.groupBy(
        F.lower("table_owner").alias("table_owner"), F.lower("table_name").alias("table_name"), "dag_run_id", "try_number"
    ).agg(
        F.max("ingested_at").alias("arrived_at"),
        F.max(F.when(usable, newest)).alias("run"),
        F.max(F.when(usable & F.col("tables_different"), F.col("recorded"))).alias("change"),
    )
    scans = [(f"{when}_{what}", what, how) for when, how in (("prev", "max_before"), ("next", "max_so_far")) for what in ("run", "change")]
    scanned = ordered_scan(runs, keys, ["arrived_at", "dag_run_id", "try_number"], scans)
    stored = tracker.select(*keys, F.struct(*facts).alias("stored")).dropDuplicates(keys)
    joined = scanned.join(bounded_broadcast(stored), keys, "left")

    def row(when: str) -> dict[str, Column]:
        run = F.col(f"{when}_run")
        take = run.isNotNull() & (F.col("stored").isNull() | (run["recorded"] >= F.col("stored.recorded")))
        taken = {"xmin_num": run["xmin_num"], "status": F.lit(FINISHED), "row_count": run["row_count"], "recorded": run["recorded"]}
        values = {name: F.when(take, value).otherwise(F.col(f"stored.{name}")) for name, value in taken.items()}
        return values | {"data_last_updated": F.greatest("stored.data_last_updated", f"{when}_change")}

    before, after = row("prev"), row("next")
    same = reduce(and_, [before[name].eqNullSafe(after[name]) for name in facts])
    return joined.select(
        *keys,
        "dag_run_id",
        "try_number",
        "arrived_at",
        *[before[name].alias(f"prev_{name}") for name in facts],
        *[after[name].alias(name) for name in facts],
        (~same).alias("changed"),
    )
