"""The publishing pass: check, publish, reconcile grants and record runs.

Every output is a table under one work root, written as a new committed
version (``sources.versioned``), so a pass stopped anywhere can simply be run
again with the same run id:

* ``stage/run=<id>``  - pinned source and target rows of the run;
* ``preflight``       - the preflight report;
* ``published``       - published tables (manifest plus per-run data);
* ``grant_plan``      - grant, revoke and owner changes;
* ``tracker``         - the tracker;
* ``outbox``          - freshness stamps for the catalog and the portal.

Outputs keyed by dataset replace only the rows of the datasets in the run, so
a single-dataset run leaves every other dataset's rows as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgate.operators import access, catalog, freshness, tracker
from snapgate.plans import preflight as preflight_plan
from snapgate.plans.publish import PublishedStore, publish_snapshots, stage_snapshots
from snapgate.sources.tables import Tables
from snapgate.sources.versioned import VersionedTable

OUTCOME_COLUMNS = ("account", "table_name", "error", "changed", "source_rows", "published", "grant_actions")


def _replace_rows(table: VersionedTable, new_rows: DataFrame, keys: DataFrame, on: list[str], props: dict) -> DataFrame:
    """New version = old rows outside ``keys`` plus ``new_rows``."""
    old = table.read()
    merged = new_rows if old is None else old.join(keys, on, "left_anti").unionByName(new_rows)
    table.write(merged, props)
    return table.read()


def run_pass(
    spark: SparkSession,
    t: Tables,
    active: DataFrame,
    registry_rows: int,
    root: str,
    run_id: str,
    as_of,
    force: list[tuple[str, str]] | tuple = (),
    sensitive: tuple[str, ...] = (),
) -> DataFrame:
    """Run the pass for the datasets in ``active``; one outcome row per dataset.
    ``sensitive`` departments grant nothing to the administrators' shared role."""
    keys = ["account", "table_name"]
    props = {"run_id": run_id}
    staged, _ = stage_snapshots(spark, active, t.table_listing, t.table_rows, root, run_id, registry_rows)

    report = preflight_plan.preflight_checks(
        active, t.table_listing, t.column_listing, staged, t.sde_registry, t.gdb_items,
        catalog.geodatabase_version(t.sde_version), registry_rows,
    )
    report = _replace_rows(VersionedTable(spark, f"{root}/preflight"), report, active.select(*keys), keys, props)
    report = report.join(active.select(*keys), keys, "left_semi")

    store = PublishedStore(spark, f"{root}/published", base_rows=t.table_rows)
    receipts = publish_snapshots(report, active, t.table_listing, staged, store, run_id, registry_rows, force)
    published_keys = receipts.select(*keys)

    # Grants: the plan for the published tables of the datasets published now.
    tables = receipts.select(F.col("viewer_schema").alias("table_schema"), "table_name").dropDuplicates()
    plan = access.reconcile_plan(
        access.grant_diff(access.wanted_grantees(active, sensitive), access.current_grantees(t.role_grants), tables),
        catalog.owner_drift(active, t.table_listing).join(tables, ["table_schema", "table_name"], "left_semi"),
    )
    plan = _replace_rows(VersionedTable(spark, f"{root}/grant_plan"), plan, tables, ["table_schema", "table_name"], props)
    actions = plan.groupBy("table_schema", "table_name").agg(F.count(F.lit(1)).alias("grant_actions"))

    # Run facts of published datasets go to the tracker.
    facts = report.join(published_keys, keys, "left_semi").select(
        F.lit(run_id).alias("dag_run_id"),
        F.lit(1).alias("try_number"),
        F.col("account").alias("table_owner"),
        "table_name",
        F.col("changed").alias("tables_different"),
        F.col("high_water").alias("xmin_num"),
        F.col("source_rows").alias("row_count"),
        F.lit(as_of).cast("timestamp").alias("recorded"),
        F.lit(as_of).cast("timestamp").alias("ingested_at"),
    )
    tracker_table = VersionedTable(spark, f"{root}/tracker")
    stored = tracker_table.read()
    new_tracker = tracker.tracker_upsert(t.xmin_tracker if stored is None else stored, facts)
    tracker_table.write(new_tracker, props)

    # Freshness stamps for changed, published datasets.
    outbox = freshness.freshness_updates(
        spark,
        freshness.changed_runs(facts, active),
        freshness.catalog_match(active, t.metadata_catalog),
        freshness.portal_item_match(active, t.portal_items),
    )
    _replace_rows(
        VersionedTable(spark, f"{root}/outbox"),
        outbox,
        published_keys.select(F.col("account").alias("table_owner"), "table_name", F.lit(run_id).alias("dag_run_id")),
        ["table_owner", "table_name", "dag_run_id"],
        props,
    )

    return (
        report.select(*keys, "error", "changed", "source_rows")
        .join(receipts.select(*keys, "viewer_schema", F.lit(True).alias("published")), keys, "left")
        .join(
            actions.withColumnRenamed("table_schema", "viewer_schema"), ["viewer_schema", "table_name"], "left"
        )
        .select(
            *keys,
            "error",
            "changed",
            "source_rows",
            F.coalesce("published", F.lit(False)).alias("published"),
            F.when(F.col("published"), F.coalesce("grant_actions", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("grant_actions"),
        )
    )


def record_run_facts(spark: SparkSession, t: Tables, active: DataFrame, root: str, catalog_updates: bool = True) -> DataFrame:
    """Fold the run log into the tracker, queue freshness stamps and stamp the
    matched portal documents; returns the new tracker."""
    props = {}
    tracker_table = VersionedTable(spark, f"{root}/tracker")
    tracker_table.write(tracker.tracker_upsert(t.xmin_tracker, t.run_log), props)
    matches = freshness.portal_item_match(active, t.portal_items)
    outbox = freshness.freshness_updates(
        spark,
        freshness.changed_runs(t.run_log, active),
        freshness.catalog_match(active, t.metadata_catalog),
        matches,
        catalog_updates,
    )
    VersionedTable(spark, f"{root}/outbox").write(outbox, props)
    latest = (
        VersionedTable(spark, f"{root}/outbox").read()
        .filter((F.col("destination") == "portal") & F.col("record_id").isNotNull())
        .groupBy(F.col("record_id").alias("id"))
        .agg(F.max_by("local_time", "changed_at").alias("date_text"))
    )
    docs = t.portal_items.join(latest, ["id"]).filter(F.col("metadata_xml").isNotNull())
    VersionedTable(spark, f"{root}/stamped_metadata").write(freshness.stamp_documents(docs), props)
    return tracker_table.read()


def tracker_incremental_merge(spark: SparkSession, t: Tables, root: str, to_ts=None, from_ts=None) -> DataFrame:
    """Apply the runs that arrived after ``from_ts`` (exclusive; None = the
    stored window end) up to ``to_ts`` (inclusive; None = everything arrived).

    Only the parts of the tracker that hold datasets of these runs are rewritten.
    The end is stored in microseconds since 1970 UTC, so the time zones of the
    session and the machine make no difference, and it never moves back."""
    table = tracker.tracker_table(spark, f"{root}/tracker_incremental", t.xmin_tracker)
    stored = table.properties().get("window_end_micros")
    if from_ts is None and stored is not None:
        from_ts = F.timestamp_micros(F.lit(stored))
    window = tracker.in_window(t.run_log, from_ts, to_ts)
    last = F.max("ingested_at") if to_ts is None else F.lit(to_ts).cast("timestamp")
    end = window.agg(F.unix_micros(last)).first()[0]
    tracker.upsert_buckets(table, window, {"window_end_micros": max((v for v in (stored, end) if v is not None), default=None)})
    return table.read()
