"""The run log read as a stream.

The source is a folder where run-fact Parquet files arrive (the file source
tracks which files it has read in its checkpoint).  Each query keeps its result
in a keyed table under a work root; every micro-batch is merged into the buckets
it touches and committed together with its batch id, and a batch whose id is
already committed is skipped.  With the source checkpoint this gives exactly-once
results across restarts: a restart neither loses nor re-applies rows.

Spark keeps no state between batches.  What late rows need of the past is read
from the stored runs, so rows count however late they arrive and nothing grows in
memory.  Merges are idempotent and order-insensitive, so late and repeated facts
are applied by the same rules as the batch jobs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgate.operators import freshness, history, tracker
from snapgate.sources.keyed import KeyedTable
from snapgate.sources.tables import SCHEMAS

DATASET = ["table_owner", "table_name"]
RUN_KEY = [*DATASET, "dag_run_id", "try_number"]


def read_run_log_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["run_log"]).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _lower_keys(runs: DataFrame) -> DataFrame:
    return runs.withColumns({c: F.lower(c) for c in DATASET})


def _run_to_end(stream: DataFrame, checkpoint: str, table: KeyedTable, merge: Callable[[DataFrame, dict], None]) -> DataFrame:
    """Merge every new batch that ``table`` does not hold yet; the table's rows."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not _applied(table, batch_id):
            merge(_lower_keys(batch), {"batch_id": batch_id})

    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table.read()


def _applied(table: KeyedTable, batch_id: int) -> bool:
    last = table.properties().get("batch_id")
    return last is not None and int(last) >= batch_id


def stream_tracker(spark: SparkSession, runs: DataFrame, stored: DataFrame, root: str) -> DataFrame:
    """Keep the tracker current from a stream of run facts, starting from ``stored``."""
    table = tracker.tracker_table(spark, f"{root}/tracker", stored)

    def merge(batch: DataFrame, done: dict) -> None:
        tracker.upsert_buckets(table, batch, done)

    return _run_to_end(runs, f"{root}/_checkpoint/tracker", table, merge)


def hourly_activity(spark: SparkSession, runs: DataFrame, root: str) -> DataFrame:
    """Runs and changed runs per owner and UTC hour of ``recorded``.  Repeated
    runs count once, and late runs update their own hour however late they arrive."""
    keys = ["window_start", "table_owner"]
    stored = spark.createDataFrame([], "window_start timestamp, table_owner string, table_name string, dag_run_id string, try_number int, changed boolean")
    run_table = KeyedTable(spark, f"{root}/hourly_runs", keys, stored.schema)
    counts = spark.createDataFrame([], "window_start timestamp, table_owner string, runs bigint, changed_runs bigint")
    table = KeyedTable(spark, f"{root}/hourly", keys, counts.schema)

    def merge(batch: DataFrame, done: dict) -> None:
        changed = F.coalesce("tables_different", F.lit(False)).alias("changed")
        fresh = batch.select(F.window("recorded", "1 hour")["start"].alias("window_start"), *RUN_KEY, changed)
        if not _applied(run_table, done["batch_id"]):
            run_table.update(fresh, lambda old: old.unionByName(fresh).dropDuplicates(["window_start", *RUN_KEY]), done)
        counted = run_table.rows_like(fresh).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("runs"), F.count_if("changed").alias("changed_runs")
        )
        table.update(fresh, lambda old: old.join(fresh.select(*keys).distinct(), keys, "left_anti").unionByName(counted), done)

    return _run_to_end(runs, f"{root}/_checkpoint/hourly", table, merge)


def sessions(spark: SparkSession, runs: DataFrame, root: str, gap_hours: float = history.DEFAULT_SESSION_GAP_HOURS) -> DataFrame:
    """Run bursts per dataset.  Each micro-batch adds its runs to the stored ones
    and recomputes the sessions of the datasets it touched, so late runs merge
    or split sessions exactly as the batch job would."""
    run_table = KeyedTable(spark, f"{root}/session_runs", DATASET, SCHEMAS["run_log"])
    found = history.run_sessions(spark.createDataFrame([], SCHEMAS["run_log"]), gap_hours)
    table = KeyedTable(spark, f"{root}/sessions", DATASET, found.schema)

    def merge(batch: DataFrame, done: dict) -> None:
        if not _applied(run_table, done["batch_id"]):
            run_table.update(batch, lambda old: old.unionByName(batch).distinct(), done)
        fresh = history.run_sessions(run_table.rows_like(batch), gap_hours)
        table.update(batch, lambda old: old.join(batch.select(*DATASET).distinct(), DATASET, "left_anti").unionByName(fresh), done)

    return _run_to_end(runs, f"{root}/_checkpoint/sessions", table, merge)


def freshness_outbox(
    spark: SparkSession, runs: DataFrame, active: DataFrame, catalog_matches: DataFrame, portal_matches: DataFrame, root: str, catalog: bool = True
) -> DataFrame:
    """Outbox rows as changed-run facts arrive; one per run and destination, with
    the run's greatest ``recorded`` even when its facts come in several batches."""
    keys = [*RUN_KEY, "destination"]

    def stamps(facts: DataFrame) -> DataFrame:
        return freshness.freshness_updates(spark, freshness.changed_runs(facts, active), catalog_matches, portal_matches, catalog)

    table = KeyedTable(spark, f"{root}/outbox", DATASET, stamps(spark.createDataFrame([], SCHEMAS["run_log"])).schema)

    def merge(batch: DataFrame, done: dict) -> None:
        fresh = stamps(batch)

        def newest(old: DataFrame) -> DataFrame:
            rows = old.unionByName(fresh)
            return rows.groupBy(*keys).agg(F.max_by(F.struct(*rows.columns), "changed_at").alias("row")).select("row.*")

        table.update(batch, newest, done)

    return _run_to_end(runs, f"{root}/_checkpoint/outbox", table, merge)
