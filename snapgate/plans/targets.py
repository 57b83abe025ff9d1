"""Published tables created for datasets that have none yet.

A new dataset cannot pass its checks before its published table exists.  Missing
ones are created empty, with the columns of their source, in a catalog layer of
this library's own: a versioned table of columns that is read along with the
database's listings.  A batch of tables appears at once or not at all, and tables
that exist already, in the database or in the layer, are never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgate.operators.catalog import listed_tables
from snapgate.sources.tables import SCHEMAS
from snapgate.sources.versioned import VersionedTable

TABLE_KEY = ["table_schema", "table_name"]
COLUMN_FIELDS = [field.name for field in SCHEMAS["column_listing"].fields]


class CreatedTables:
    """The tables created under one work root, as rows of ``column_listing``."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, f"{root.rstrip('/')}/created_tables")
        self.empty = spark.createDataFrame([], SCHEMAS["column_listing"])

    def columns(self) -> DataFrame:
        stored = self.table.read()
        return self.empty if stored is None else stored

    def with_columns(self, column_listing: DataFrame) -> DataFrame:
        """The database's column listing and the columns of the created tables."""
        return column_listing.unionByName(self.columns())

    def with_tables(self, table_listing: DataFrame) -> DataFrame:
        """The database's table listing and the created tables, each owned by its schema's role."""
        created = self.columns().select(*TABLE_KEY).distinct()
        return table_listing.unionByName(
            created.withColumns({"tableowner": F.col("table_schema"), "table_type": F.lit("BASE TABLE")})
        )

    def add(self, columns: DataFrame) -> None:
        """Add tables by their columns; a call without any writes nothing."""
        if not columns.isEmpty():
            self.table.write(self.columns().unionByName(columns))


def missing_targets(active: DataFrame, table_listing: DataFrame, column_listing: DataFrame) -> DataFrame:
    """Columns of the published tables that active datasets lack, as rows of ``column_listing``.

    A source without a listing or without columns gives none.  Where several
    datasets lack the same table, the source with the smallest account counts."""
    listed = listed_tables(table_listing)
    sources = column_listing.select(F.col("table_schema").alias("account"), "table_name").distinct()
    lacking = (
        active.select("account", "table_name", "viewer_schema")
        .join(listed.withColumnRenamed("table_schema", "account"), ["account", "table_name"], "left_semi")
        .join(sources, ["account", "table_name"], "left_semi")
        .join(listed.withColumnRenamed("table_schema", "viewer_schema"), ["viewer_schema", "table_name"], "left_anti")
        .groupBy("viewer_schema", "table_name")
        .agg(F.min("account").alias("table_schema"))
    )
    return (
        column_listing.join(lacking, TABLE_KEY)
        .drop("table_schema")
        .withColumnRenamed("viewer_schema", "table_schema")
        .select(*COLUMN_FIELDS)
    )


def create_missing_targets(active: DataFrame, table_listing: DataFrame, column_listing: DataFrame, created: CreatedTables) -> DataFrame:
    """Create the tables of :func:`missing_targets` that ``created`` lacks too; their columns."""
    missing = missing_targets(active, created.with_tables(table_listing), created.with_columns(column_listing)).checkpoint()
    created.add(missing)
    return missing.select(*TABLE_KEY, "column_name", "ordinal_position", "data_type", "udt_name")
