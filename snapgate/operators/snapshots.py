"""Whole-table reads and per-table statistics over ``table_rows``.

``table_rows`` holds the rows of every source and published table; it is the
one large input.  Per-table statistics are a single aggregation grouped by
table, combined map-side, so a table holding a large share of all rows costs
no more than its scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapgate.functions.rows import COMPARED_COLUMNS
from snapgate.operators.catalog import listed_tables
from snapgate.sources.tables import DATA_COLUMNS

DATA_COLUMN_NAMES = [name for name, _ in DATA_COLUMNS]


def read_snapshot(table_rows: DataFrame, schema: str, table: str) -> DataFrame:
    """Every row of one table exactly as stored (repeats kept), data columns and
    row_version.  Names match exactly; the filter reaches the Parquet scan."""
    return table_rows.filter((F.col("table_schema") == schema) & (F.col("table_name") == table)).select(
        *DATA_COLUMN_NAMES, "row_version"
    )


def table_stats(table_rows: DataFrame) -> DataFrame:
    """(table_schema, table_name, row_count, high_water) for every table with rows."""
    return table_rows.groupBy("table_schema", "table_name").agg(
        F.count(F.lit(1)).alias("row_count"), F.max("row_version").alias("high_water")
    )


def row_counts(table_listing: DataFrame, stats: DataFrame) -> DataFrame:
    """Exact row count of every listed table, 0 when it has no rows."""
    return (
        listed_tables(table_listing)
        .join(stats, ["table_schema", "table_name"], "left")
        .select("table_schema", "table_name", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))
    )


def high_water_mark(table_listing: DataFrame, stats: DataFrame) -> DataFrame:
    """Largest row version of every listed table, null when it has no rows."""
    return (
        listed_tables(table_listing)
        .join(stats, ["table_schema", "table_name"], "left")
        .select("table_schema", "table_name", "high_water")
    )


def largest_tables(stats: DataFrame, k: int = 10) -> DataFrame:
    """The k tables with most rows, ranked 1..k; ties by schema then name.

    ``orderBy().limit(k)`` plans as a top-k on each partition, so only k rows
    per partition move; the final numbering runs over those k rows."""
    top = stats.orderBy(F.desc("row_count"), "table_schema", "table_name").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("row_count"), "table_schema", "table_name"))
    return top.select(rank.cast("int").alias("rank"), "table_schema", "table_name", "row_count")


def listed_column_names(column_listing: DataFrame, schema: str, table: str) -> set[str]:
    """Names of the compared columns one table lists (at most a dozen values)."""
    rows = (
        column_listing.filter(
            (F.col("table_schema") == schema) & (F.col("table_name") == table) & F.col("column_name").isin(*COMPARED_COLUMNS)
        )
        .select("column_name")
        .distinct()
        .collect()
    )
    return {r["column_name"] for r in rows}


def comparable_projection(
    table_rows: DataFrame, column_listing: DataFrame, source_schema: str, target_schema: str, table: str
) -> DataFrame:
    """Source and target rows of one table in one comparable layout: side, then
    the compared columns; a column the source does not list is null on both sides."""
    listed = listed_column_names(column_listing, source_schema, table)
    side = F.when(F.col("table_schema") == source_schema, F.lit("source")).otherwise(F.lit("target"))
    rows = table_rows.filter(
        F.col("table_schema").isin(source_schema, target_schema) & (F.col("table_name") == table)
    )
    projected = [F.col(c) if c in listed else F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in COMPARED_COLUMNS]
    out = rows.select(side.alias("side"), *projected)
    if source_schema == target_schema:
        # A table compared with itself appears once per side.
        out = out.unionByName(out.withColumn("side", F.lit("target")))
    return out
