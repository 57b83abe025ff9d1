"""Which check run first saw each row, by the row-version marks that runs record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgate.operators.sequence import ordered_scan
from snapgate.sizing import broadcast_within

DATASET = ["account", "table_name"]


def new_marks(run_log: DataFrame) -> DataFrame:
    """The runs whose mark is above all earlier ones of their dataset, with the
    earlier maximum as ``above``; no other run can be the first to see a row."""
    runs = (
        run_log.groupBy(F.lower("table_owner").alias("account"), F.lower("table_name").alias("table_name"), "dag_run_id")
        .agg(F.max("xmin_num").alias("mark"), F.max("recorded").alias("seen_at"))
        .filter("mark IS NOT NULL")
    )
    scanned = ordered_scan(runs, DATASET, ["seen_at", "dag_run_id"], [("above", "mark", "max_before")])
    return scanned.filter("above IS NULL OR mark > above").select(*DATASET, "dag_run_id", "seen_at", "mark", "above")


def rows_by_run(sources: DataFrame, table_rows: DataFrame, run_log: DataFrame, registry_rows: int) -> DataFrame:
    """``account, table_name, dag_run_id, seen_at, row_count`` for the datasets in
    ``sources`` (account, table_name): the rows of their source table that each run
    saw first.  Rows above every mark have a null run.

    Rows are counted by version before they meet the runs, and each version is
    placed by the running maximum of marks, so no row is paired with many runs."""
    tables = broadcast_within(sources.select(F.col("account").alias("table_schema"), "table_name"), registry_rows)
    versions = (
        table_rows.select("table_schema", "table_name", "row_version")
        .join(tables, ["table_schema", "table_name"], "left_semi")
        .groupBy(F.col("table_schema").alias("account"), "table_name", F.col("row_version").alias("mark"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    runs = new_marks(run_log).join(broadcast_within(sources.select(*DATASET), registry_rows), DATASET, "left_semi")
    # In falling order of marks, the last run before a version is the first that saw it.
    run = F.struct((-F.col("mark")).alias("falling"), "dag_run_id", "seen_at")
    events = runs.select(*DATASET, (-F.col("mark")).alias("falling"), F.lit(0).alias("kind"), run.alias("run"), F.lit(0).cast("long").alias("n")).unionByName(
        versions.select(*DATASET, (-F.col("mark")).alias("falling"), F.lit(1).alias("kind"), F.lit(None).cast(runs.select(run.alias("r")).schema["r"].dataType).alias("run"), "n")
    )
    placed = ordered_scan(events, DATASET, ["falling", "kind"], [("first_run", "run", "max_so_far")])
    return (
        placed.filter("kind = 1")
        .groupBy(*DATASET, F.col("first_run.dag_run_id").alias("dag_run_id"), F.col("first_run.seen_at").alias("seen_at"))
        .agg(F.sum("n").alias("row_count"))
    )
