"""Bringing published tables up to date by their changed rows.

A table is kept as the rows it had at first and the change sets written since.
Publishing looks for changes in two steps.  Rows are dealt into buckets by their
hash, and the sums of the hashes tell which buckets differ between a source and
its published table: one pass without moving a row.  Only rows of those buckets
are then compared one by one.  So an unchanged table costs one scan, and a small
change moves and writes few rows however large the table is.

A change set counts once it is committed, which switches all its tables at once.
A stopped run leaves only files that nobody reads, and the next one finds the
same changes again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapgate.functions.rows import row_hash
from snapgate.operators.snapshots import DATA_COLUMN_NAMES
from snapgate.plans.publish import TABLE_KEY
from snapgate.sizing import bounded_broadcast, broadcast_within
from snapgate.sources.versioned import VersionedTable

INSERTED, DELETED = "inserted", "deleted"
ROW = [*TABLE_KEY, *DATA_COLUMN_NAMES]
BUCKETS = 256
COPIES = 10_000  # rows that one step of repeating makes


def repeated(rows: DataFrame, copies: str) -> DataFrame:
    """Each row as often as its column ``copies`` (long) says, which is dropped."""
    full = F.transform(F.sequence(F.lit(0).cast("long"), F.floor((F.col(copies) - 1) / COPIES)), lambda i: F.least(F.col(copies) - i * COPIES, F.lit(COPIES)))
    parts = rows.filter(F.col(copies) > 0).withColumn(copies, F.explode(full))
    return parts.withColumn(copies, F.explode(F.array_repeat(F.lit(True), F.col(copies).cast("int")))).drop(copies)


def _same_row(left: DataFrame, right: DataFrame) -> Column:
    """Null equals null; tables have no null names."""
    same = (left["table_schema"] == right["table_schema"]) & (left["table_name"] == right["table_name"])
    for name in DATA_COLUMN_NAMES:
        same = same & left[name].eqNullSafe(right[name])
    return same


class ChangedTables:
    """Published tables as ``base_rows`` (table key, data columns) and the change sets below ``root``."""

    def __init__(self, spark: SparkSession, root: str, base_rows: DataFrame):
        self.spark, self.root = spark, root.rstrip("/")
        self.base_rows = base_rows.select(*ROW)
        self.committed = VersionedTable(spark, f"{self.root}/committed")

    def _paths(self) -> list[str]:
        sets = self.committed.read()
        return [] if sets is None else sorted(row["path"] for row in sets.collect())

    def _read(self, *paths: str) -> DataFrame:
        added = [T.StructField(name, T.StringType()) for name in ("account", "change")]
        schema = T.StructType([*self.base_rows.schema.fields, *added])
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def changes(self, run_id: str | None = None) -> DataFrame:
        """The change table: table key, data columns, ``account`` and ``change``
        (inserted or deleted), one row per copy; of all runs or of one."""
        paths = self._paths()
        return self._read(*[p for p in paths if run_id is None or p.rsplit("/", 1)[1].rsplit("-", 1)[0] == f"run={run_id}"])

    def rows(self) -> DataFrame:
        """All rows as they are now.  Only rows equal to deleted ones are counted again."""
        if not self._paths():
            return self.base_rows
        net = F.sum(F.when(F.col("change") == INSERTED, 1).otherwise(-1)).alias("net")
        changed = self.changes().groupBy(*ROW).agg(net).filter("net <> 0")
        fewer = bounded_broadcast(changed.filter("net < 0"))
        base = self.base_rows
        kept = base.join(fewer, _same_row(base, fewer), "left_anti")
        met = base.join(fewer, _same_row(base, fewer), "left_semi").groupBy(*ROW).agg(F.count(F.lit(1)).alias("net"))
        left = met.unionByName(changed).groupBy(*ROW).agg(F.sum("net").alias("net"))
        return kept.unionByName(repeated(left, "net"))

    def update(self, datasets: DataFrame, source_rows: DataFrame, run_id: str, registry_rows: int) -> DataFrame:
        """Give each published table of ``datasets`` (account, table_name,
        viewer_schema; one per published table) its source's rows.

        Returns the datasets with how many rows were inserted, deleted and kept."""
        sources = datasets.select(F.col("account").alias("table_schema"), "table_name", "viewer_schema")
        targets = datasets.select(F.col("viewer_schema").alias("table_schema"), "table_name")
        new = (
            source_rows.join(broadcast_within(sources, registry_rows), TABLE_KEY)
            .withColumn("table_schema", F.col("viewer_schema"))
            .select(*ROW, F.lit(1).alias("sign"))
        )
        old = self.rows().join(broadcast_within(targets, registry_rows), TABLE_KEY, "left_semi").select(*ROW, F.lit(-1).alias("sign"))
        hashes = {"_a": row_hash(DATA_COLUMN_NAMES), "_b": row_hash(DATA_COLUMN_NAMES, "second")}
        both = new.unionByName(old).withColumns(hashes).withColumn("bucket", F.pmod("_a", F.lit(BUCKETS)))

        # At most BUCKETS rows per published table.
        signed = [F.sum(F.col(c).cast("decimal(38,0)") * F.col("sign")).alias(c) for c in ("_a", "_b")]
        rows_before = F.count_if(F.col("sign") < 0).alias("rows_before")
        buckets = both.groupBy(*TABLE_KEY, "bucket").agg(F.sum("sign").alias("more"), *signed, rows_before).checkpoint()
        differing = buckets.filter("more <> 0 OR _a <> 0 OR _b <> 0").select(*TABLE_KEY, "bucket")

        path = f"{self.root}/changes/run={run_id}-{uuid.uuid4().hex[:12]}"
        changed = not differing.isEmpty()
        if changed:
            accounts = broadcast_within(datasets.select(F.col("viewer_schema").alias("table_schema"), "table_name", "account"), registry_rows)
            found = (
                both.join(bounded_broadcast(differing), [*TABLE_KEY, "bucket"], "left_semi")
                .groupBy(*ROW)
                .agg(F.sum("sign").alias("more"))
                .filter("more <> 0")
                .withColumns({"change": F.when(F.col("more") > 0, INSERTED).otherwise(DELETED), "more": F.abs("more")})
                .join(accounts, TABLE_KEY)
            )
            repeated(found, "more").select(*ROW, "account", "change").write.parquet(path)
            sets = [(p,) for p in [*self._paths(), path]]
            self.committed.write(self.spark.createDataFrame(sets, "path string").coalesce(1), {"run_id": run_id})

        written = self._read(*[path] if changed else []).groupBy(*TABLE_KEY).agg(
            *[F.count_if(F.col("change") == kind).alias(kind) for kind in (INSERTED, DELETED)]
        )
        before = buckets.groupBy(*TABLE_KEY).agg(F.sum("rows_before").alias("rows_before"))
        return (
            datasets.withColumnRenamed("viewer_schema", "table_schema")
            .join(before, TABLE_KEY, "left")
            .join(written, TABLE_KEY, "left")
            .fillna(0, ["rows_before", INSERTED, DELETED])
            .select("account", "table_name", F.col("table_schema").alias("viewer_schema"), INSERTED, DELETED, (F.col("rows_before") - F.col(DELETED)).alias("kept"))
        )


def one_per_published_table(datasets: DataFrame) -> DataFrame:
    """Of the datasets that share a published table, the one with the smallest account."""
    return datasets.groupBy("viewer_schema", "table_name").agg(F.min("account").alias("account")).select("account", "table_name", "viewer_schema")
