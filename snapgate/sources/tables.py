"""The input tables, each read with an explicit schema.

The tables mirror a database where departments load tables into their own
schema and a publishing job copies each one to ``viewer_<account>``:

* ``dataset_configs`` - the registry, one row per config file.
* ``table_rows``      - the rows of every source and published table.
* ``column_listing``, ``table_listing`` - the database catalogs.
* ``sde_registry``, ``gdb_items``, ``sde_version`` - geodatabase registration.
* ``role_grants``     - current table privileges.
* ``run_log``, ``xmin_tracker`` - run facts and the stored tracker.
* ``metadata_catalog``, ``portal_items`` - the metadata site and map portal.

Reading with a declared schema keeps column pruning and filter pushdown to the
Parquet scan, and fails fast if a file drifts from the expected layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, B, BIN = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType(), T.BinaryType()
TS, TS_NTZ = T.TimestampType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The data columns every source and published table shares, in table order.
DATA_COLUMNS = (
    ("objectid", L),
    ("gdb_geomattr_data", BIN),
    ("shape", BIN),
    ("feature_id", S),
    ("label", S),
    ("category", S),
    ("status_code", I),
    ("amount", D),
    ("is_active", B),
    ("unit_count", L),
    ("observed_at", TS_NTZ),
    ("props", S),
)

SCHEMAS: dict[str, T.StructType] = {
    "dataset_configs": _schema(
        ("config_path", S), ("table_name", S), ("account_name", S), ("oracle_account_name", S),
        ("status", S), ("share_privileges", S), ("override_viewer_account", S),
        ("dept_managed_etl", B), ("upload_to_ago", B), ("upload_to_carto", B),
        ("ago_alternate_upload_name", S), ("rowcount_difference_threshold", D),
        ("force_viewer_registered", B), ("index_fields", S), ("is_view", B), ("view_name", S),
        ("migrated", B), ("schedule_interval", S), ("execution_timeout", I),
    ),
    "table_rows": _schema(("table_schema", S), ("table_name", S), *DATA_COLUMNS, ("row_version", L)),
    "column_listing": _schema(
        ("table_schema", S), ("table_name", S), ("column_name", S), ("ordinal_position", I),
        ("data_type", S), ("udt_name", S), ("is_nullable", S), ("character_maximum_length", I),
    ),
    "table_listing": _schema(("table_schema", S), ("table_name", S), ("tableowner", S), ("table_type", S)),
    "sde_registry": _schema(
        ("registration_id", L), ("table_name", S), ("schema", S), ("owner", S), ("rowid_column", S),
        ("description", S), ("object_flags", I), ("registration_date", L), ("config_keyword", S),
    ),
    "gdb_items": _schema(
        ("objectid", L), ("uuid", S), ("type", S), ("name", S), ("physicalname", S), ("path", S),
        ("definition", S),
    ),
    "sde_version": _schema(
        ("major", I), ("minor", I), ("bugfix", I), ("description", S), ("release", I), ("sdesvr_rel_low", I),
    ),
    "role_grants": _schema(
        ("grantor", S), ("grantee", S), ("table_catalog", S), ("table_schema", S), ("table_name", S),
        ("privilege_type", S), ("is_grantable", S), ("with_hierarchy", S),
    ),
    "run_log": _schema(
        ("dag_run_id", S), ("try_number", I), ("table_owner", S), ("table_name", S),
        ("tables_different", B), ("xmin_num", L), ("row_count", L), ("recorded", TS), ("ingested_at", TS),
    ),
    "xmin_tracker": _schema(
        ("table_owner", S), ("table_name", S), ("xmin_num", L), ("status", S), ("row_count", L),
        ("recorded", TS), ("data_last_updated", TS),
    ),
    "metadata_catalog": _schema(
        ("id", S), ("source_path", S), ("name", S), ("dataset", S), ("summary", S),
        ("dataset_department", S), ("dataset_contact_text", S), ("description", S),
        ("development_process", S),
    ),
    "portal_items": _schema(
        ("id", S), ("service_name", S), ("title", S), ("type", S), ("owner", S), ("search_rank", I),
        ("metadata_xml", S),
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from ``<tables_dir>/<name>.parquet`` with its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the input tables of one folder: ``Tables(spark, d).run_log``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
