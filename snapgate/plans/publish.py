"""Staging and publishing.

Staging pins every table a run reads (each active dataset's source and, if
different, its comparison target) into one Parquet folder for the run, so the
checks and the copy read the same rows even if sources change meanwhile.
Rerunning the same run id pins them anew.  Tables share files here and in the
published copy: their number, and with it that of the tasks reading them, follows
the rows and not the tables.

Publishing copies each dataset that passed (or is forced) to its viewer schema
as a whole replacement.  All published tables of a run are written in one job
to a folder that no earlier attempt has used; the written row counts are read
back and compared with the source counts; only then does a new manifest version
(see ``sources.versioned``) point those tables at the new folder.  A table whose
counts differ stays as it was and stops no other.  Readers resolve
each published table through the newest committed manifest, so a stopped run
never exposes a partial table and tables not published keep their rows.
Tables never published by this store read from the base rows it was given.

Every entry of the manifest names the manifest version whose entry it replaced,
so a run can be undone: its tables are pointed back at the rows they held before,
all in one new manifest version.  Undoing moves no rows, and runs can be undone
one after another back to the base rows.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgate.operators.catalog import listed_tables
from snapgate.operators.snapshots import DATA_COLUMN_NAMES, table_stats
from snapgate.sizing import bounded_broadcast, broadcast_within
from snapgate.sources.versioned import VersionedTable

TABLE_KEY = ["table_schema", "table_name"]
ENTRY = "table_schema string, table_name string, run_id string, path string, rows long, replaced int"


def tables_to_stage(active: DataFrame, table_listing: DataFrame) -> DataFrame:
    """Distinct listed tables that are a source or comparison target of an active dataset."""
    wanted = active.select(F.col("account").alias("table_schema"), "table_name").unionByName(
        active.select(F.col("compare_schema").alias("table_schema"), "table_name")
    )
    return wanted.join(listed_tables(table_listing), TABLE_KEY, "left_semi").dropDuplicates()


def stage_snapshots(
    spark: SparkSession, active: DataFrame, table_listing: DataFrame, table_rows: DataFrame, root: str, run_id: str, registry_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Write the run's pinned tables; returns (staged rows, per-table summary).

    The summary has one row per staged table: row_count and high_water read
    back from the written snapshot (0 and null for a table without rows)."""
    keys = tables_to_stage(active, table_listing)
    path = f"{root}/stage/run={run_id}-{uuid.uuid4().hex[:12]}"
    rows = table_rows.join(broadcast_within(keys, 2 * registry_rows), TABLE_KEY, "left_semi")
    rows.write.parquet(path)
    staged_schema = rows.schema
    VersionedTable(spark, f"{root}/stage_index").write(
        spark.createDataFrame([(run_id, path)], "run_id string, path string"), {"run_id": run_id, "path": path}
    )
    # An explicit schema also reads a run that staged no rows.
    staged = spark.read.schema(staged_schema).parquet(path)
    summary = (
        keys.join(table_stats(staged), TABLE_KEY, "left")
        .select(*TABLE_KEY, F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"), "high_water")
    )
    return staged, summary


class PublishedStore:
    """Published tables: base rows overlaid by the versions this store wrote."""

    def __init__(self, spark: SparkSession, root: str, base_rows: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_rows = base_rows
        self.manifest = VersionedTable(spark, f"{self.root}/manifest")

    def data_path(self, attempt: str) -> str:
        return f"{self.root}/rows/run={attempt}"

    def entries(self) -> DataFrame | None:
        """(table_schema, table_name, run_id, path, rows, replaced) of every table this
        store publishes.  ``run_id`` is the attempt that wrote it, ``replaced`` the
        manifest version whose entry it replaced; null means the base rows."""
        return self.manifest.read()

    def rows(self) -> DataFrame:
        """All published rows as (table_schema, table_name, data columns)."""
        entries = self.entries()
        cols = [*TABLE_KEY, *[c for c in DATA_COLUMN_NAMES]]
        base = self.base_rows.select(*cols) if self.base_rows is not None else None
        if entries is None:
            return base
        paths = [r["path"] for r in entries.select("path").distinct().collect()]
        if not paths and base is not None:
            return base
        schema = self.base_rows.select(*cols).schema.add("run", "string") if self.base_rows is not None else None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        # Runs of earlier versions lie in a folder of their own, with one folder for each table.
        folders = sorted({path.rsplit("/", 1)[0] for path in paths})
        runs = [reader.option("basePath", f).parquet(*[p for p in paths if p.rsplit("/", 1)[0] == f]) for f in folders]
        written = (
            reduce(DataFrame.unionByName, runs)
            .join(bounded_broadcast(entries.select(*TABLE_KEY, F.col("run_id").alias("run"))), [*TABLE_KEY, "run"], "left_semi")
            .select(*cols)
        )
        if base is None:
            return written
        return base.join(entries.select(*TABLE_KEY), TABLE_KEY, "left_anti").unionByName(written)

    def publish(self, rows: DataFrame, expected: DataFrame, run_id: str) -> DataFrame:
        """Write ``rows`` (table_schema = target, table_name, data columns) as the
        run's new version of the tables in ``expected`` (table key, rows), verify
        the counts, then commit.  Returns (table key, rows_written) of the tables
        switched; one whose counts differ keeps its old rows."""
        attempt = f"{run_id}-{uuid.uuid4().hex[:12]}"
        path = self.data_path(attempt)
        out = rows.select(*TABLE_KEY, *DATA_COLUMN_NAMES)
        # Rows are dealt by table and value, so small tables share a file and a large one gets several;
        # in order of their tables, a reader of one table skips the other row groups.
        dealt = out.repartitionByRange(*TABLE_KEY, F.xxhash64(*DATA_COLUMN_NAMES)).sortWithinPartitions(*TABLE_KEY)
        dealt.write.parquet(path)
        written = self.spark.read.schema(out.schema).parquet(path).groupBy(*TABLE_KEY).agg(F.count(F.lit(1)).alias("written"))
        check = expected.join(written, TABLE_KEY, "left").withColumn("written", F.coalesce("written", F.lit(0)).cast("long"))
        version = self.manifest.current_version()
        old = self.manifest.read(version) if version else self.spark.createDataFrame([], ENTRY)
        # A rerun of a run replaces its own rows, not those to go back to.
        replaced = F.when(F.col("old.run_id").isNull(), None).when(_of_run("old.run_id", run_id), F.col("old.replaced"))
        new_entries = (
            check.filter(F.col("written") == F.col("rows"))
            .join(old.select(*TABLE_KEY, F.struct("run_id", "replaced").alias("old")), TABLE_KEY, "left")
            .select(
                *TABLE_KEY,
                F.lit(attempt).alias("run_id"),
                F.lit(path).alias("path"),
                F.col("written").alias("rows"),
                replaced.otherwise(F.lit(version)).cast("int").alias("replaced"),
            )
        )
        manifest = old.join(new_entries.select(*TABLE_KEY), TABLE_KEY, "left_anti").unionByName(new_entries)
        switched = self.manifest.read(self.manifest.write(manifest, {"run_id": run_id}))
        return switched.filter(F.col("run_id") == attempt).select(*TABLE_KEY, F.col("rows").alias("rows_written"))

    def undo(self, run_id: str) -> DataFrame:
        """Give every table that the run published the rows it held before.

        Returns (table key, rows_published, rows_restored), one row per table; a
        table without earlier rows is empty again.  Tables that a later run has
        published since keep that run's rows.  Undoing a run again changes
        nothing and returns the same rows."""
        version, undone = self.manifest.current_version(), None
        if version and self.manifest.read(version).filter(_of_run("run_id", run_id)).isEmpty():
            done = (self.manifest.properties(v) for v in self.manifest.committed_versions())
            undone = next((p["undone_from"] for p in done if p.get("undone") == run_id), None)
            version = undone
        if version is None:
            return self.spark.createDataFrame([], "table_schema string, table_name string, rows_published long, rows_restored long")
        entries = self.manifest.read(version)
        published = entries.filter(_of_run("run_id", run_id))
        if undone is None:
            self.manifest.write(
                entries.join(published.select(*TABLE_KEY), TABLE_KEY, "left_anti").unionByName(self._replaced_by(published)),
                {"undone": run_id, "undone_from": version},
            )
        now = table_stats_of(self.rows(), published.select(*TABLE_KEY))
        return published.join(now, TABLE_KEY, "left").select(
            *TABLE_KEY,
            F.col("rows").alias("rows_published"),
            F.coalesce("row_count", F.lit(0)).cast("long").alias("rows_restored"),
        )

    def _replaced_by(self, entries: DataFrame) -> DataFrame:
        """The manifest entries that ``entries`` replaced."""
        versions = [r[0] for r in entries.select("replaced").distinct().collect() if r[0] is not None]
        if not versions:
            return entries.limit(0)
        wanted = entries.select(*TABLE_KEY, F.col("replaced").alias("v"))
        return self.manifest.read_versions(versions).join(wanted, [*TABLE_KEY, "v"], "left_semi").select(*entries.columns)


def _of_run(attempt: str, run_id: str) -> Column:
    """Whether an attempt (``<run_id>-<12 hexadecimal digits>``) belongs to the run."""
    return F.col(attempt).substr(F.lit(1), F.length(attempt) - 13) == run_id


def table_stats_of(rows: DataFrame, tables: DataFrame) -> DataFrame:
    """(table key, row_count) of the given tables that have rows."""
    return rows.join(bounded_broadcast(tables), TABLE_KEY, "left_semi").groupBy(*TABLE_KEY).agg(F.count(F.lit(1)).alias("row_count"))


def undo_publishing(store: PublishedStore, receipts: DataFrame, run_id: str) -> DataFrame:
    """Undo a run; one row per dataset of its ``receipts``: the rows the run
    wrote and the rows that its published table holds again."""
    undone = store.undo(run_id).withColumnRenamed("table_schema", "viewer_schema")
    return receipts.join(undone, ["viewer_schema", "table_name"]).select(
        "account", "table_name", "viewer_schema", "rows_published", "rows_restored"
    )


def datasets_to_publish(report: DataFrame, active: DataFrame, table_listing: DataFrame, force: list[tuple[str, str]] | tuple = ()) -> DataFrame:
    """(account, table_name, viewer_schema, source_rows) of every dataset whose report has
    no error (or that is forced) and whose source and published table both exist."""
    keys = ["account", "table_name"]
    forced = report.sparkSession.createDataFrame(list(force), "account string, table_name string").withColumn("forced", F.lit(True))
    listed = listed_tables(table_listing)
    return (
        report.select(*keys, "error", "source_rows")
        .join(active.select(*keys, "viewer_schema"), keys)
        .join(forced, keys, "left")
        .filter(F.col("error").isNull() | F.coalesce("forced", F.lit(False)))
        .join(listed.withColumnRenamed("table_schema", "account"), keys, "left_semi")
        .join(listed.withColumnRenamed("table_schema", "viewer_schema"), ["viewer_schema", "table_name"], "left_semi")
        .select(*keys, "viewer_schema", F.coalesce("source_rows", F.lit(0)).cast("long").alias("source_rows"))
    )


def publish_snapshots(
    report: DataFrame,
    active: DataFrame,
    table_listing: DataFrame,
    source_rows: DataFrame,
    store: PublishedStore,
    run_id: str,
    registry_rows: int,
    force: list[tuple[str, str]] | tuple = (),
) -> DataFrame:
    """Publish every dataset of ``datasets_to_publish``.  One receipt per published dataset."""
    # Pinned, so that tasks over the rows do not carry the metrics of all checks behind the report.
    eligible = datasets_to_publish(report, active, table_listing, force).checkpoint()
    lookup = broadcast_within(
        eligible.select(F.col("account").alias("table_schema"), "table_name", "viewer_schema"), registry_rows
    )
    rows = source_rows.join(lookup, TABLE_KEY).select(
        F.col("viewer_schema").alias("table_schema"), "table_name", *DATA_COLUMN_NAMES
    )
    expected = eligible.select(F.col("viewer_schema").alias("table_schema"), "table_name", F.col("source_rows").alias("rows"))
    receipts = store.publish(rows, expected, run_id)
    return eligible.join(
        receipts.withColumnRenamed("table_schema", "viewer_schema"), ["viewer_schema", "table_name"]
    ).select("account", "table_name", "viewer_schema", "rows_written")
