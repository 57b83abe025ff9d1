"""Checks against the database catalogs, for all active datasets at once.

Inputs are the active registry rows (``registry.active``) and the catalog
tables.  Every check is an equi-join on exact names: a table exists when
``table_listing`` lists it, whatever ``table_rows`` holds.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgate.functions import xml
from snapgate.functions.rows import GEOMETRY_COLUMN, IGNORED_COLUMNS
from snapgate.functions.text import strip_ws
from snapgate.functions.versions import INT8_LAST_UNSUPPORTED, first_word, version_leq

# Database name that prefixes geodatabase item names and catalog paths.
DEFAULT_DATABASE = "gisdb"
GEOMETRY_TYPE = "geometry"


def listed_tables(table_listing: DataFrame) -> DataFrame:
    """Distinct (table_schema, table_name) of the table catalog."""
    return table_listing.select("table_schema", "table_name").dropDuplicates()


def column_catalog(table_listing: DataFrame, column_listing: DataFrame) -> DataFrame:
    """Columns and types of every listed table; a table without columns gets one
    row with error NO_COLUMNS."""
    cols = column_listing.select("table_schema", "table_name", "column_name", "data_type")
    return (
        listed_tables(table_listing)
        .join(cols, ["table_schema", "table_name"], "left")
        .select(
            "table_schema",
            "table_name",
            "column_name",
            "data_type",
            F.when(F.col("column_name").isNull(), F.lit("NO_COLUMNS")).alias("error"),
        )
    )


def table_presence(active: DataFrame, table_listing: DataFrame) -> DataFrame:
    """source_exists / target_exists per active dataset (exact names)."""
    keys = listed_tables(table_listing)
    src = keys.select(F.col("table_schema").alias("account"), "table_name", F.lit(True).alias("source_exists"))
    tgt = keys.select(F.col("table_schema").alias("compare_schema"), "table_name", F.lit(True).alias("target_exists"))
    return (
        active.select("account", "table_name", "compare_schema")
        .join(src, ["account", "table_name"], "left")
        .join(tgt, ["compare_schema", "table_name"], "left")
        .select(
            "account",
            "table_name",
            "compare_schema",
            F.coalesce("source_exists", F.lit(False)).alias("source_exists"),
            F.coalesce("target_exists", F.lit(False)).alias("target_exists"),
        )
    )


def compared_pairs(active: DataFrame, table_listing: DataFrame) -> DataFrame:
    """(account, table_name, compare_schema) of active datasets whose source and
    comparison target both exist."""
    return (
        table_presence(active, table_listing)
        .filter(F.col("source_exists") & F.col("target_exists"))
        .select("account", "table_name", "compare_schema")
    )


def _schema_columns(column_listing: DataFrame) -> DataFrame:
    """Compared columns of every table: ignored columns dropped, shape typed as geometry."""
    return column_listing.filter(~F.col("column_name").isin(*IGNORED_COLUMNS)).select(
        "table_schema",
        "table_name",
        "column_name",
        F.when(F.col("column_name") == GEOMETRY_COLUMN, F.lit(GEOMETRY_TYPE)).otherwise(F.col("data_type")).alias(
            "data_type"
        ),
    )


def schema_diff(active: DataFrame, table_listing: DataFrame, column_listing: DataFrame) -> DataFrame:
    """Column differences between source and comparison target: ONLY_SOURCE,
    ONLY_TARGET or TYPE_CHANGED.  Order, lengths and nullability do not count."""
    pairs = compared_pairs(active, table_listing)
    cols = _schema_columns(column_listing)
    src = pairs.join(
        cols.withColumnRenamed("table_schema", "account"), ["account", "table_name"]
    ).select("account", "table_name", "column_name", F.col("data_type").alias("source_type"))
    tgt = pairs.join(
        cols.withColumnRenamed("table_schema", "compare_schema"), ["compare_schema", "table_name"]
    ).select("account", "table_name", "column_name", F.col("data_type").alias("target_type"))
    kind = (
        F.when(F.col("target_type").isNull(), F.lit("ONLY_SOURCE"))
        .when(F.col("source_type").isNull(), F.lit("ONLY_TARGET"))
        .when(F.col("source_type") != F.col("target_type"), F.lit("TYPE_CHANGED"))
    )
    return (
        src.join(tgt, ["account", "table_name", "column_name"], "full")
        .withColumn("kind", kind)
        .filter(F.col("kind").isNotNull())
        .select("account", "table_name", "column_name", "kind", "source_type", "target_type")
    )


def schema_drift_summary(diff: DataFrame) -> DataFrame:
    """Per account and kind: datasets with that kind of difference, and columns."""
    return diff.groupBy("account", "kind").agg(
        F.count_distinct("table_name").alias("datasets"), F.count(F.lit(1)).alias("columns")
    )


def registration_audit(active: DataFrame, sde_registry: DataFrame, gdb_items: DataFrame, db: str = DEFAULT_DATABASE) -> DataFrame:
    """registered / unregistered / inconsistent per active dataset, with the
    missing part for inconsistent ones."""
    reg = (
        sde_registry.select(F.col("schema").alias("account"), F.lower("table_name").alias("table_lc"))
        .dropDuplicates()
        .withColumn("has_row", F.lit(True))
    )
    items = (
        gdb_items.select(F.lower("name").alias("item_name")).dropDuplicates().withColumn("has_item", F.lit(True))
    )
    keyed = active.select("account", "table_name").withColumns(
        {
            "table_lc": F.lower("table_name"),
            "item_name": F.concat(F.lit(db + "."), F.col("account"), F.lit("."), F.lower("table_name")),
        }
    )
    joined = keyed.join(reg, ["account", "table_lc"], "left").join(items, ["item_name"], "left")
    has_row = F.coalesce("has_row", F.lit(False))
    has_item = F.coalesce("has_item", F.lit(False))
    return joined.select(
        "account",
        "table_name",
        F.when(has_row & has_item, F.lit("registered"))
        .when(~has_row & ~has_item, F.lit("unregistered"))
        .otherwise(F.lit("inconsistent"))
        .alias("state"),
        F.when(has_row & ~has_item, F.lit("ITEM")).when(~has_row & has_item, F.lit("REGISTRY_ROW")).alias("missing"),
    )


NAME_PATTERN = r"(?s)<Name>(.*?)</Name>"


def used_items(gdb_items: DataFrame) -> DataFrame:
    """(item_name, definition): of items with one name, ignoring case, the first is used."""
    return gdb_items.groupBy(F.lower("name").alias("item_name")).agg(F.min_by("definition", "objectid").alias("definition"))


def registered_identity(
    active: DataFrame, audit: DataFrame, sde_registry: DataFrame, gdb_items: DataFrame, db: str = DEFAULT_DATABASE
) -> DataFrame:
    """For registered datasets: the name inside the item definition and the
    registry's row-id column; BAD_DEFINITION, BAD_ROWID or OK."""
    reg = sde_registry.groupBy(F.col("schema").alias("account"), F.lower("table_name").alias("table_lc")).agg(
        F.min_by("rowid_column", "registration_id").alias("rowid_column")
    )
    registered = audit.filter(F.col("state") == "registered").select("account", "table_name")
    keyed = registered.withColumns(
        {
            "table_lc": F.lower("table_name"),
            "item_name": F.concat(F.lit(db + "."), F.col("account"), F.lit("."), F.lower("table_name")),
        }
    )
    joined = keyed.join(reg, ["account", "table_lc"], "left").join(used_items(gdb_items), ["item_name"], "left")
    name = F.when(F.col("definition").rlike(NAME_PATTERN), F.regexp_extract("definition", NAME_PATTERN, 1))
    return joined.withColumn("registered_name", name).select(
        "account",
        "table_name",
        "registered_name",
        "rowid_column",
        F.when(F.col("registered_name").isNull(), F.lit("BAD_DEFINITION"))
        .when(~F.coalesce(F.lower("rowid_column") == "objectid", F.lit(False)), F.lit("BAD_ROWID"))
        .otherwise(F.lit("OK"))
        .alias("result"),
    )


def registered_fields_audit(audit: DataFrame, gdb_items: DataFrame, column_listing: DataFrame, db: str = DEFAULT_DATABASE) -> DataFrame:
    """Columns of registered source tables that the geodatabase does not describe
    (NOT_REGISTERED), and described ones that the table no longer has (COLUMN_GONE).

    Tables without listed columns and definitions without fields are left out:
    nothing can be said about them."""
    field_names = xml.field_names

    @F.pandas_udf("array<string>")
    def fields_of(definitions: pd.Series) -> pd.Series:
        return definitions.map(field_names)

    keys = ["account", "table_name"]
    item_name = F.concat(F.lit(db + "."), F.col("account"), F.lit("."), F.lower("table_name"))
    registered = audit.filter(F.col("state") == "registered").select(*keys, item_name.alias("item_name"))
    described = registered.join(used_items(gdb_items), "item_name").select(*keys, F.explode(fields_of("definition")).alias("name"), F.lit(True).alias("described"))
    listed = registered.join(column_listing.withColumnRenamed("table_schema", "account"), keys).select(
        *keys, F.col("column_name").alias("name"), F.lit(False).alias("described")
    )
    names = (
        described.unionByName(listed)
        .withColumn("column_name", F.lower(strip_ws(F.col("name"))))
        .filter("column_name <> ''")
        .groupBy(*keys, "column_name")
        .agg(F.bool_or("described").alias("described"), F.bool_or(~F.col("described")).alias("listed"))
    )
    known = names.groupBy(*keys).agg(F.bool_or("described").alias("any_described"), F.bool_or("listed").alias("any_listed"))
    return (
        names.filter("described <> listed")
        .join(known.filter("any_described AND any_listed"), keys, "left_semi")
        .select(*keys, "column_name", F.when(F.col("listed"), "NOT_REGISTERED").otherwise("COLUMN_GONE").alias("problem"))
    )


def geodatabase_version(sde_version: DataFrame) -> str | None:
    """The dotted version: first word of the single sde_version row's description."""
    row = sde_version.select(first_word(F.col("description")).alias("v")).agg(F.max("v").alias("v")).first()
    return row["v"] if row else None


def type_policy(
    active: DataFrame,
    audit: DataFrame,
    column_listing: DataFrame,
    version: str | None,
    int8_last_unsupported: str = INT8_LAST_UNSUPPORTED,
) -> DataFrame:
    """Columns of registered (or force-registered) source tables whose type the
    geodatabase cannot hold: BOOL always, INT8 up to the pinned version."""
    subject = (
        active.join(audit.select("account", "table_name", "state"), ["account", "table_name"])
        .filter((F.col("state") == "registered") | F.coalesce("force_viewer_registered", F.lit(False)))
        .select("account", "table_name")
    )
    cols = column_listing.filter(
        ~F.col("column_name").isin(*IGNORED_COLUMNS) & (F.col("column_name") != GEOMETRY_COLUMN)
    ).select(F.col("table_schema").alias("account"), "table_name", "column_name", "data_type", "udt_name")
    int8_blocked = version_leq(F.lit(version), int8_last_unsupported) if version else F.lit(False)
    is_bool = (F.col("data_type") == "boolean") | (F.col("udt_name") == "bool")
    is_int8 = (F.col("data_type") == "bigint") | (F.col("udt_name") == "int8")
    reason = F.when(is_bool, F.lit("BOOL")).when(is_int8 & F.coalesce(int8_blocked, F.lit(False)), F.lit("INT8"))
    return (
        subject.join(cols, ["account", "table_name"])
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("account", "table_name", "column_name", "data_type", "reason")
    )


def owner_drift(active: DataFrame, table_listing: DataFrame) -> DataFrame:
    """Published tables whose owner is not their viewer schema's role."""
    published = active.select(F.col("viewer_schema").alias("table_schema"), "table_name").dropDuplicates()
    return (
        published.join(table_listing.select("table_schema", "table_name", "tableowner"), ["table_schema", "table_name"])
        .filter(~F.col("tableowner").eqNullSafe(F.col("table_schema")))
        .select(
            "table_schema",
            "table_name",
            F.col("tableowner").alias("current_owner"),
            F.col("table_schema").alias("new_owner"),
        )
        .dropDuplicates(["table_schema", "table_name"])
    )


def unregistered_spatial_tables(active: DataFrame, audit: DataFrame, column_listing: DataFrame) -> DataFrame:
    """Active source tables with a shape column that are not registered."""
    shapes = column_listing.filter(F.col("column_name") == GEOMETRY_COLUMN).select(
        F.col("table_schema").alias("account"), "table_name", F.col("udt_name").alias("shape_type")
    )
    return (
        active.select("account", "table_name")
        .join(shapes, ["account", "table_name"])
        .join(audit.select("account", "table_name", "state"), ["account", "table_name"])
        .filter(F.col("state") != "registered")
        .select("account", "table_name", "state", "shape_type")
    )
