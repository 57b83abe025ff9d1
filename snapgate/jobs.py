"""One entry point per query: ``fn(spark, tables_dir) -> DataFrame``.

Each reads the input tables from ``tables_dir`` (``<name>.parquet`` per table)
and runs the operators over all of them.  Jobs with side effects (publishing,
tracker versions, outboxes, streaming sinks) write under a fresh folder below
the session's ``spark.checkpoint.dir`` unless given a ``work_dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgate.functions.timefmt import wall_time
from snapgate.operators import (
    access,
    catalog,
    compare,
    estimates,
    freshness,
    history,
    learning,
    loads,
    missed,
    registry,
    snapshots,
    tracker,
)
from snapgate.plans import changes
from snapgate.plans import index as index_plan
from snapgate.plans import preflight as preflight_plan
from snapgate.plans import publish as publish_plan
from snapgate.plans import publishing, targets
from snapgate.session import scratch_folder
from snapgate.sizing import broadcast_within
from snapgate.sources.tables import Tables
from snapgate.sources.versioned import VersionedTable, is_folder
from snapgate.streaming import run_log as run_stream


class Context:
    """The tables of one folder plus registry-derived frames most jobs share."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.t = Tables(spark, tables_dir)
        self._registry_rows: int | None = None
        self._active: DataFrame | None = None

    @property
    def active(self) -> DataFrame:
        """Active registry rows, pinned once per job (a reliable checkpoint of a
        registry-sized table) so that the many checks built on it share one
        small scan instead of re-deriving the registry in every branch."""
        if self._active is None:
            self._active = registry.active(self.t.dataset_configs).checkpoint()
        return self._active

    @property
    def registry_rows(self) -> int:
        """Config count: the proven bound for every registry-derived lookup."""
        if self._registry_rows is None:
            self._registry_rows = self.t.dataset_configs.count()
        return self._registry_rows

    def audit(self) -> DataFrame:
        return catalog.registration_audit(self.active, self.t.sde_registry, self.t.gdb_items)

    def pairs(self) -> DataFrame:
        return catalog.compared_pairs(self.active, self.t.table_listing)

    def stats(self) -> DataFrame:
        return snapshots.table_stats(self.t.table_rows)

    def counted_pairs(self) -> DataFrame:
        return compare.pair_counts(self.pairs(), self.stats())

    def tagged(self, pairs: DataFrame) -> DataFrame:
        """Both sides of every pair, datasets compared with themselves included."""
        sides = compare.side_map(pairs, self.t.column_listing, include_self=True)
        return compare.tagged_rows(self.t.table_rows, sides, self.registry_rows)

    def multiplicities(self, pairs: DataFrame, json_by_meaning: bool = False) -> DataFrame:
        sides = compare.side_map(pairs, self.t.column_listing)
        tagged = compare.tagged_rows(self.t.table_rows, sides, self.registry_rows, json_by_meaning)
        return compare.multiplicities(tagged)


def _write_table(spark: SparkSession, df: DataFrame, path: str | None, purpose: str) -> DataFrame:
    """Writes ``df`` to ``path``, which must not exist yet, or to a fresh folder
    under the checkpoint root, and reads it back."""
    path = path or scratch_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Registry ------------------------------------------------------------------


def load_registry(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Usable configs with derived key, activity, shares and schemas.  Quarantined
    configs are written with their reason to ``quarantine_path`` (Parquet,
    a new folder) or a fresh folder under the checkpoint root."""
    t = Tables(spark, tables_dir)
    _write_table(spark, registry.quarantined(t.dataset_configs), quarantine_path, "quarantine")
    return registry.load_registry(t.dataset_configs)


def active_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.active_datasets(Tables(spark, tables_dir).dataset_configs)


def resolve_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.resolve_targets(Tables(spark, tables_dir).dataset_configs)


def registry_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.registry_duplicates(Tables(spark, tables_dir).dataset_configs)


def registry_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return registry.registry_audit(t.dataset_configs, t.column_listing)


# Catalog checks ------------------------------------------------------------


def column_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return catalog.column_catalog(t.table_listing, t.column_listing)


def table_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Context(spark, tables_dir)
    return catalog.table_presence(c.active, c.t.table_listing).drop("compare_schema")


def schema_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Context(spark, tables_dir)
    return catalog.schema_diff(c.active, c.t.table_listing, c.t.column_listing)


def schema_drift_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.schema_drift_summary(schema_diff(spark, tables_dir))


def registration_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Context(spark, tables_dir).audit()


def registered_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Context(spark, tables_dir)
    return catalog.registered_identity(c.active, c.audit(), c.t.sde_registry, c.t.gdb_items)


def registered_fields_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns that changed after their table was registered with the geodatabase."""
    c = Context(spark, tables_dir)
    return catalog.registered_fields_audit(c.audit(), c.t.gdb_items, c.t.column_listing)


def type_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Context(spark, tables_dir)
    version = catalog.geodatabase_version(c.t.sde_version)
    return catalog.type_policy(c.active, c.audit(), c.t.column_listing, version)


def owner_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Context(spark, tables_dir)
    return catalog.owner_drift(c.active, c.t.table_listing)


def unregistered_spatial_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Context(spark, tables_dir)
    return catalog.unregistered_spatial_tables(c.active, c.audit(), c.t.column_listing)


# Snapshots and statistics ----------------------------------------------------


def _largest_active_pair(c: Context) -> tuple[str, str, str] | None:
    """(account, compare_schema, table) of the compared dataset with the largest
    source, ties by account and table: the default subject of one-table jobs."""
    row = (
        c.counted_pairs()
        .orderBy(F.desc("source_rows"), "account", "table_name")
        .select("account", "compare_schema", "table_name")
        .first()
    )
    return (row["account"], row["compare_schema"], row["table_name"]) if row else None


def read_snapshot(spark: SparkSession, tables_dir: str, schema: str | None = None, table: str | None = None) -> DataFrame:
    """One whole table as stored; by default the largest compared source table."""
    c = Context(spark, tables_dir)
    if schema is None or table is None:
        pick = _largest_active_pair(c)
        schema, table = (pick[0], pick[2]) if pick else ("", "")
    return snapshots.read_snapshot(c.t.table_rows, schema, table)


def comparable_projection(
    spark: SparkSession, tables_dir: str, source_schema: str | None = None, target_schema: str | None = None, table: str | None = None
) -> DataFrame:
    """Source and target of one dataset in one comparable layout; by default the
    compared dataset with the largest source."""
    c = Context(spark, tables_dir)
    if source_schema is None or target_schema is None or table is None:
        pick = _largest_active_pair(c)
        source_schema, target_schema, table = pick if pick else ("", "", "")
    return snapshots.comparable_projection(c.t.table_rows, c.t.column_listing, source_schema, target_schema, table)


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Context(spark, tables_dir)
    return snapshots.row_counts(c.t.table_listing, c.stats())


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Context(spark, tables_dir)
    return snapshots.high_water_mark(c.t.table_listing, c.stats())


def largest_tables(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return snapshots.largest_tables(Context(spark, tables_dir).stats(), k)


# Content comparison --------------------------------------------------------


def content_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Context(spark, tables_dir)
    pairs = c.pairs()
    return compare.content_diff(pairs, c.multiplicities(pairs))


def content_diff_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Context(spark, tables_dir)
    pairs = c.pairs()
    return compare.content_diff_strict(pairs, c.multiplicities(pairs))


def content_diff_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Context(spark, tables_dir)
    return compare.content_diff_rows(c.multiplicities(c.pairs()))


def json_insensitive_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Context(spark, tables_dir)
    pairs = c.pairs()
    return compare.content_diff(pairs, c.multiplicities(pairs, json_by_meaning=True))


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.duplicate_rows(Tables(spark, tables_dir).table_rows)


def double_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare.double_loads(Tables(spark, tables_dir).table_rows)


def changed_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Context(spark, tables_dir)
    pairs = c.pairs()
    return compare.changed_columns(pairs, c.t.column_listing, c.tagged(pairs))


def rowcount_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Context(spark, tables_dir)
    return compare.rowcount_drift(c.counted_pairs(), c.active)


def change_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts first; rows are compared only for pairs whose counts are equal."""
    c = Context(spark, tables_dir)
    counted = c.counted_pairs()
    to_compare = compare.needs_content_check(counted)
    diff = compare.content_diff(to_compare, c.multiplicities(to_compare))
    return compare.change_verdict(counted, diff)


# Run history ----------------------------------------------------------------


def rowcount_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.rowcount_history(Tables(spark, tables_dir).run_log)


def drift_band_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return history.drift_band_backtest(history.rowcount_history(t.run_log), registry.registry(t.dataset_configs))


def xmin_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.xmin_regressions(Tables(spark, tables_dir).run_log)


def late_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.late_runs(Tables(spark, tables_dir).run_log)


def duplicate_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.duplicate_runs(Tables(spark, tables_dir).run_log)


def change_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.change_frequency(Tables(spark, tables_dir).run_log)


def top_changing_datasets(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return history.top_changing_datasets(history.change_frequency(Tables(spark, tables_dir).run_log), k)


def failing_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Context(spark, tables_dir)
    return history.failing_datasets(c.t.run_log, c.active, c.registry_rows)


def missed_runs(spark: SparkSession, tables_dir: str, from_ts=None, to_ts=None) -> DataFrame:
    """Scheduled runs that never happened, one row per unbroken series."""
    c = Context(spark, tables_dir)
    return missed.missed_runs(c.active, c.t.run_log, c.registry_rows, from_ts, to_ts)


def rows_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows of each department table every check run was the first to see."""
    c = Context(spark, tables_dir)
    listed = catalog.listed_tables(c.t.table_listing).withColumnRenamed("table_schema", "account")
    sources = c.active.select("account", "table_name").join(listed, ["account", "table_name"], "left_semi")
    return loads.rows_by_run(sources, c.t.table_rows, c.t.run_log, c.registry_rows)


def run_sessions(spark: SparkSession, tables_dir: str, gap_hours: float = history.DEFAULT_SESSION_GAP_HOURS) -> DataFrame:
    return history.run_sessions(Tables(spark, tables_dir).run_log, gap_hours)


# Access -------------------------------------------------------------------


def current_grantees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return access.current_grantees(Tables(spark, tables_dir).role_grants)


def wanted_grantees(spark: SparkSession, tables_dir: str, sensitive: tuple[str, ...] = ()) -> DataFrame:
    return access.wanted_grantees(Context(spark, tables_dir).active, sensitive)


def _grant_inputs(c: Context, sensitive: tuple[str, ...] = ()):
    active = c.active
    return access.wanted_grantees(active, sensitive), access.published_tables(active, c.t.table_listing)


def grant_diff(spark: SparkSession, tables_dir: str, sensitive: tuple[str, ...] = ()) -> DataFrame:
    c = Context(spark, tables_dir)
    wanted, tables = _grant_inputs(c, sensitive)
    return access.grant_diff(wanted, access.current_grantees(c.t.role_grants), tables)


def reconcile_grants(
    spark: SparkSession, tables_dir: str, plan_path: str | None = None, sensitive: tuple[str, ...] = ()
) -> DataFrame:
    """The grant/revoke/owner plan for every published table, written to
    ``plan_path`` (Parquet, a new folder) or a fresh folder under the checkpoint root."""
    c = Context(spark, tables_dir)
    wanted, tables = _grant_inputs(c, sensitive)
    plan = access.reconcile_plan(
        access.grant_diff(wanted, access.current_grantees(c.t.role_grants), tables),
        catalog.owner_drift(c.active, c.t.table_listing),
    )
    return _write_table(spark, plan, plan_path, "grant-plan")


def grant_plan_fixpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the grant plan until it is empty; the final grants of every published table."""
    c = Context(spark, tables_dir)
    wanted, tables = _grant_inputs(c)
    keys = ["table_schema", "table_name"]
    state = (
        c.t.role_grants.join(tables, keys, "left_semi")
        .select(*keys, "grantee", "privilege_type")
        .dropDuplicates()
    )
    while True:
        plan = access.grant_diff(wanted, access.current_grantees(state), tables)
        if plan.isEmpty():
            return state
        # Each round's state is checkpointed, cutting the lineage of the loop.
        state = access.apply_grant_plan(state, plan).checkpoint()


def privilege_level_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Context(spark, tables_dir)
    wanted, tables = _grant_inputs(c)
    return access.privilege_level_drift(wanted, c.t.role_grants, tables)


def grantee_access_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Context(spark, tables_dir)
    wanted, tables = _grant_inputs(c)
    return access.grantee_access_summary(wanted, c.t.role_grants, tables)


def unmanaged_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Context(spark, tables_dir)
    return access.unmanaged_access(c.t.role_grants, c.active, c.t.table_listing)


# Tracker -------------------------------------------------------------------


def tracker_upsert(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The tracker after all runs, committed as a new version of ``<work_dir>/tracker``."""
    t = Tables(spark, tables_dir)
    table = VersionedTable(spark, f"{work_dir or scratch_folder(spark, 'tracker')}/tracker")
    table.write(tracker.tracker_upsert(t.xmin_tracker, t.run_log))
    return table.read()


def tracker_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tracker.tracker_history(t.xmin_tracker, t.run_log)


def orphan_tracker_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Context(spark, tables_dir)
    keys = c.active.select(F.col("account").alias("table_owner"), "table_name")
    return c.t.xmin_tracker.join(keys, ["table_owner", "table_name"], "left_anti").select(
        "table_owner", "table_name", "recorded", "data_last_updated"
    )


def orphan_published_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Context(spark, tables_dir)
    published = c.active.select(F.col("viewer_schema").alias("table_schema"), "table_name")
    orphans = (
        c.t.table_listing.filter(F.col("table_schema").startswith("viewer_"))
        .join(published, ["table_schema", "table_name"], "left_anti")
        .select("table_schema", "table_name", "tableowner")
        .dropDuplicates(["table_schema", "table_name"])
    )
    return orphans.join(c.stats().select("table_schema", "table_name", "row_count"), ["table_schema", "table_name"], "left").fillna(
        {"row_count": 0}
    )


def rows_since_high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows written after the row-version mark the tracker stored."""
    c = Context(spark, tables_dir)
    act = c.active.select("account", "table_name")
    stored = c.t.xmin_tracker.select(
        F.col("table_owner").alias("account"), "table_name", F.col("xmin_num").alias("stored_xmin")
    ).dropDuplicates(["account", "table_name"])
    subject = act.join(stored, ["account", "table_name"], "left")
    lookup = subject.withColumnRenamed("account", "table_schema")
    rows = c.t.table_rows.select("table_schema", "table_name", "row_version").join(
        broadcast_within(lookup, c.registry_rows), ["table_schema", "table_name"]
    )
    counts = rows.groupBy("table_schema", "table_name").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.sum(
            F.when(F.col("stored_xmin").isNull() | (F.col("row_version") > F.col("stored_xmin")), 1).otherwise(0)
        ).alias("newer_rows"),
    )
    return (
        subject.join(counts.withColumnRenamed("table_schema", "account"), ["account", "table_name"], "left")
        .fillna({"newer_rows": 0, "total_rows": 0})
        .select("account", "table_name", "stored_xmin", F.col("newer_rows").cast("long"), F.col("total_rows").cast("long"))
    )


def tracker_count_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Context(spark, tables_dir)
    act = c.active.select("account", "table_name", F.col("viewer_schema").alias("table_schema"))
    listed = catalog.listed_tables(c.t.table_listing)
    stored = c.t.xmin_tracker.select(
        F.col("table_owner").alias("account"), "table_name", F.col("row_count").alias("tracker_rows")
    ).dropDuplicates(["account", "table_name"])
    subject = act.join(listed, ["table_schema", "table_name"], "left_semi").join(stored, ["account", "table_name"])
    counts = c.stats().select("table_schema", "table_name", F.col("row_count").alias("published_rows"))
    return (
        subject.join(counts, ["table_schema", "table_name"], "left")
        .fillna({"published_rows": 0})
        .filter(~F.col("tracker_rows").eqNullSafe(F.col("published_rows")))
        .select("account", "table_name", "tracker_rows", "published_rows")
    )


def dataset_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Context(spark, tables_dir)
    act = c.active
    presence = catalog.table_presence(act, c.t.table_listing).drop("compare_schema")
    audit = c.audit().select("account", "table_name", F.col("state").alias("registration"))
    src = c.stats().select(F.col("table_schema").alias("account"), "table_name", F.col("row_count").alias("source_rows"))
    tr = c.t.xmin_tracker.select(
        F.col("table_owner").alias("account"),
        "table_name",
        "data_last_updated",
        F.col("recorded").alias("tracker_recorded"),
    ).dropDuplicates(["account", "table_name"])
    return (
        act.select("account", "table_name", "viewer_schema", "compare_schema")
        .join(presence, ["account", "table_name"], "left")
        .join(audit, ["account", "table_name"], "left")
        .join(src, ["account", "table_name"], "left")
        .join(tr, ["account", "table_name"], "left")
        .fillna({"source_rows": 0})
        .select(
            "account",
            "table_name",
            "viewer_schema",
            "compare_schema",
            "source_exists",
            "target_exists",
            "registration",
            F.col("source_rows").cast("long"),
            "data_last_updated",
            "tracker_recorded",
        )
    )


def self_compared_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Datasets compared with themselves, and whether the source really differs
    from its published table (multiset comparison)."""
    c = Context(spark, tables_dir)
    selfc = c.active.filter(F.col("compare_schema") == F.col("account")).select(
        "account",
        "table_name",
        "viewer_schema",
        F.when(F.coalesce("dept_managed_etl", F.lit(False)), F.lit("DEPT_MANAGED")).otherwise(F.lit("NO_SHARES")).alias("reason"),
    )
    listed = catalog.listed_tables(c.t.table_listing)
    real = (
        selfc.join(listed.withColumnRenamed("table_schema", "account"), ["account", "table_name"], "left_semi")
        .join(listed.withColumnRenamed("table_schema", "viewer_schema"), ["viewer_schema", "table_name"], "left_semi")
        .select("account", "table_name", F.col("viewer_schema").alias("compare_schema"))
    )
    strict = compare.content_diff_strict(real, c.multiplicities(real))
    return selfc.join(strict.select("account", "table_name", F.col("changed").alias("published_differs")), ["account", "table_name"], "left").select(
        "account", "table_name", "reason", "published_differs"
    )


# Freshness ------------------------------------------------------------------


def default_as_of(t: Tables):
    """The latest recorded run: a data-derived 'now' that keeps results repeatable."""
    return t.run_log.agg(F.max("recorded")).first()[0]


def catalog_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Context(spark, tables_dir)
    return freshness.catalog_match(c.active, c.t.metadata_catalog)


def portal_item_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Context(spark, tables_dir)
    return freshness.portal_item_match(c.active, c.t.portal_items)


def freshness_updates(spark: SparkSession, tables_dir: str, catalog_updates: bool = True, outbox_path: str | None = None) -> DataFrame:
    c = Context(spark, tables_dir)
    act = c.active
    out = freshness.freshness_updates(
        spark,
        freshness.changed_runs(c.t.run_log, act),
        freshness.catalog_match(act, c.t.metadata_catalog),
        freshness.portal_item_match(act, c.t.portal_items),
        catalog_updates,
    )
    return _write_table(spark, out, outbox_path, "outbox")


def stamp_revise_date(spark: SparkSession, tables_dir: str, date_text: str | None = None) -> DataFrame:
    """Stamp every portal document; by default with the latest run's New York wall time."""
    t = Tables(spark, tables_dir)
    if date_text is None:
        as_of = default_as_of(t)
        date_text = spark.range(1).select(wall_time(spark, F.lit(as_of).cast("timestamp"))).first()[0]
    return freshness.stamp_revise_date(t.portal_items, date_text)


def portal_revise_date_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Context(spark, tables_dir)
    matches = freshness.portal_item_match(c.active, c.t.portal_items)
    return freshness.portal_revise_date_audit(spark, matches, c.t.portal_items, c.t.xmin_tracker)


def resync_freshness(spark: SparkSession, tables_dir: str, stamps_path: str | None = None) -> DataFrame:
    """The stamps and stamped documents, written as a table and read back."""
    c = Context(spark, tables_dir)
    stamps = freshness.resync_freshness(
        spark,
        c.active,
        c.t.xmin_tracker,
        freshness.catalog_match(c.active, c.t.metadata_catalog),
        freshness.portal_item_match(c.active, c.t.portal_items),
        c.t.portal_items,
    )
    return _write_table(spark, stamps, stamps_path, "freshness-stamps")


def stale_datasets(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30) -> DataFrame:
    c = Context(spark, tables_dir)
    return freshness.stale_datasets(c.active, c.t.xmin_tracker, as_of or default_as_of(c.t), days)


# Preflight -------------------------------------------------------------------


def _preflight(c: Context, table_rows: DataFrame | None = None) -> DataFrame:
    return preflight_plan.preflight_checks(
        c.active,
        c.t.table_listing,
        c.t.column_listing,
        c.t.table_rows if table_rows is None else table_rows,
        c.t.sde_registry,
        c.t.gdb_items,
        catalog.geodatabase_version(c.t.sde_version),
        c.registry_rows,
    )


def preflight_checks(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """The preflight report, written as a table (``report_path`` or a fresh
    folder under the checkpoint root) and read back."""
    return _write_table(spark, _preflight(Context(spark, tables_dir)), report_path, "preflight")


def account_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preflight_plan.account_status_summary(_preflight(Context(spark, tables_dir)))


# Publishing pass -----------------------------------------------------------


DEFAULT_RUN_ID = "manual__snapgate"


def stage_snapshots(spark: SparkSession, tables_dir: str, work_dir: str | None = None, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    c = Context(spark, tables_dir)
    root = work_dir or scratch_folder(spark, "pass")
    _, summary = publish_plan.stage_snapshots(spark, c.active, c.t.table_listing, c.t.table_rows, root, run_id, c.registry_rows)
    return summary


def publish_snapshots(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, run_id: str = DEFAULT_RUN_ID, force=()
) -> DataFrame:
    c = Context(spark, tables_dir)
    root = work_dir or scratch_folder(spark, "pass")
    # Written once: the copy, its count check and the receipts all read it.
    report = _write_table(spark, _preflight(c), None, "preflight")
    store = publish_plan.PublishedStore(spark, f"{root}/published", base_rows=c.t.table_rows)
    return publish_plan.publish_snapshots(report, c.active, c.t.table_listing, c.t.table_rows, store, run_id, c.registry_rows, force)


def publish_changes(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, run_id: str = DEFAULT_RUN_ID, force=()
) -> DataFrame:
    """Bring the published tables up to date by writing only the rows that changed,
    below ``<work_dir>/changed``.  ``ChangedTables`` there gives the tables' rows and the
    change table for downstream readers."""
    c = Context(spark, tables_dir)
    report = _write_table(spark, _preflight(c), None, "preflight")
    datasets = changes.one_per_published_table(publish_plan.datasets_to_publish(report, c.active, c.t.table_listing, force)).checkpoint()
    tables = changes.ChangedTables(spark, f"{work_dir or scratch_folder(spark, 'changes')}/changed", c.t.table_rows)
    return tables.update(datasets, c.t.table_rows, run_id, c.registry_rows)


def rollback_publish(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, run_id: str = DEFAULT_RUN_ID, force=()
) -> DataFrame:
    """Publish like :func:`publish_snapshots`, then undo the run: what it wrote and
    what each of its tables holds again.  To undo a run of long ago, use
    ``PublishedStore.undo``."""
    root = work_dir or scratch_folder(spark, "pass")
    receipts = _write_table(spark, publish_snapshots(spark, tables_dir, root, run_id, force), None, "receipts")
    store = publish_plan.PublishedStore(spark, f"{root}/published", base_rows=Tables(spark, tables_dir).table_rows)
    return publish_plan.undo_publishing(store, receipts, run_id)


def create_missing_targets(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Create the published tables that new datasets lack, in the catalog layer of
    ``work_dir``; the columns of the tables created by this call."""
    c = Context(spark, tables_dir)
    created = targets.CreatedTables(spark, work_dir or scratch_folder(spark, "targets"))
    return targets.create_missing_targets(c.active, c.t.table_listing, c.t.column_listing, created)


def index_published_tables(
    spark: SparkSession, tables_dir: str, folder: str | None = None, block_rows: int = index_plan.BLOCK_ROWS
) -> DataFrame:
    """Store the published tables in the order of their index fields below
    ``folder`` (new, or a fresh one under the checkpoint root); their block index."""
    c = Context(spark, tables_dir)
    fields = index_plan.index_columns(c.active, c.t.table_listing, c.t.column_listing)
    folder = folder or scratch_folder(spark, "indexed")
    return index_plan.block_report(index_plan.write_indexed(spark, fields, c.t.table_rows, c.registry_rows, folder, block_rows))


def publish_all_datasets(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, run_id: str = DEFAULT_RUN_ID, as_of=None, force=(), sensitive: tuple[str, ...] = ()
) -> DataFrame:
    """The whole pass; ``sensitive`` departments grant nothing to the administrators' shared role."""
    c = Context(spark, tables_dir)
    root = work_dir or scratch_folder(spark, "pass")
    as_of = as_of or default_as_of(c.t)
    out = publishing.run_pass(spark, c.t, c.active, c.registry_rows, root, run_id, as_of, force, sensitive)
    return _write_table(spark, out, f"{root}/outcomes/{run_id}-{uuid.uuid4().hex[:12]}", "outcomes")


def publish_one_dataset(
    spark: SparkSession,
    tables_dir: str,
    account: str | None = None,
    table: str | None = None,
    work_dir: str | None = None,
    run_id: str = DEFAULT_RUN_ID,
    as_of=None,
    force: bool = False,
    sensitive: tuple[str, ...] = (),
) -> DataFrame:
    """The pass for one dataset; by default the compared dataset with the largest source."""
    c = Context(spark, tables_dir)
    if account is None or table is None:
        pick = _largest_active_pair(c)
        account, table = (pick[0], pick[2]) if pick else ("", "")
    root = work_dir or scratch_folder(spark, "pass")
    one = c.active.filter((F.col("account") == account) & (F.col("table_name") == table))
    forced = [(account, table)] if force else []
    as_of = as_of or default_as_of(c.t)
    out = publishing.run_pass(spark, c.t, one, c.registry_rows, root, run_id, as_of, forced, sensitive)
    return _write_table(spark, out, f"{root}/outcomes/{run_id}-{uuid.uuid4().hex[:12]}", "outcomes")


def record_run_facts(spark: SparkSession, tables_dir: str, work_dir: str | None = None, catalog_updates: bool = True) -> DataFrame:
    c = Context(spark, tables_dir)
    return publishing.record_run_facts(spark, c.t, c.active, work_dir or scratch_folder(spark, "record"), catalog_updates)


def tracker_incremental_merge(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, to_ts=None, from_ts=None
) -> DataFrame:
    root = work_dir or scratch_folder(spark, "merge")
    return publishing.tracker_incremental_merge(spark, Tables(spark, tables_dir), root, to_ts, from_ts)


# Streaming -----------------------------------------------------------------


def _run_log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A run log that is a folder is streamed file by file; a single file is picked by name."""
    path = f"{tables_dir.rstrip('/')}/run_log.parquet"
    if is_folder(spark, path):
        return run_stream.read_run_log_stream(spark, path)
    return run_stream.read_run_log_stream(spark, tables_dir.rstrip("/"), file_glob="run_log.parquet")


def run_log_stream_tracker(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    root = work_dir or scratch_folder(spark, "stream-tracker")
    return run_stream.stream_tracker(spark, _run_log_stream(spark, tables_dir), t.xmin_tracker, root)


def run_hourly_activity(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    return run_stream.hourly_activity(spark, _run_log_stream(spark, tables_dir), work_dir or scratch_folder(spark, "stream-hourly"))


def stream_run_sessions(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    return run_stream.sessions(spark, _run_log_stream(spark, tables_dir), work_dir or scratch_folder(spark, "stream-sessions"))


def stream_freshness_outbox(spark: SparkSession, tables_dir: str, work_dir: str | None = None, catalog_updates: bool = True) -> DataFrame:
    c = Context(spark, tables_dir)
    act = c.active
    return run_stream.freshness_outbox(
        spark,
        _run_log_stream(spark, tables_dir),
        act,
        freshness.catalog_match(act, c.t.metadata_catalog),
        freshness.portal_item_match(act, c.t.portal_items),
        work_dir or scratch_folder(spark, "stream-outbox"),
        catalog_updates,
    )


# Estimates -----------------------------------------------------------------


def approx_distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_distinct_rows(Tables(spark, tables_dir).table_rows)


def snapshot_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.snapshot_fingerprint(Tables(spark, tables_dir).table_rows)


def published_copy_skip(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Context(spark, tables_dir)
    pairs = c.pairs()
    return estimates.published_copy_skip(pairs, c.tagged(pairs))


def approx_content_diff(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    c = Context(spark, tables_dir)
    tagged = compare.tagged_rows(c.t.table_rows, compare.side_map(c.pairs(), c.t.column_listing), c.registry_rows)
    return estimates.approx_content_diff(c.counted_pairs(), tagged, c.registry_rows, fraction, seed=seed)


def approx_freshness_lag_quantiles(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    c = Context(spark, tables_dir)
    return estimates.approx_freshness_lag_quantiles(c.active, c.t.xmin_tracker, as_of or default_as_of(c.t))


# Learned signals -------------------------------------------------------------


def learned_rowcount_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learning.learned_rowcount_band(history.rowcount_history(Tables(spark, tables_dir).run_log))


def change_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learning.change_likelihood(Tables(spark, tables_dir).run_log)
