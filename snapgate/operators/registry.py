"""The dataset registry: which configs are usable, active, and where they publish.

One row per config file.  A config is keyed by (account, table): the account
trimmed and lower-cased, the table taken from the config's file name.  Configs
without an account, and second copies of a key (by ``config_path`` order), are
quarantined with a reason rather than dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapgate.functions import registry as R
from snapgate.functions.text import is_blank, strip_ws

QUARANTINE_NO_ACCOUNT = "NO_ACCOUNT"
QUARANTINE_DUPLICATE = "DUPLICATE_KEY"

# Config fields later steps read, carried through the registry.
CARRIED_FIELDS = (
    "status",
    "share_privileges",
    "override_viewer_account",
    "dept_managed_etl",
    "upload_to_ago",
    "upload_to_carto",
    "ago_alternate_upload_name",
    "rowcount_difference_threshold",
    "force_viewer_registered",
    "index_fields",
    "is_view",
    "view_name",
    "schedule_interval",
)


def _keyed(configs: DataFrame) -> DataFrame:
    return configs.withColumns(
        {
            "account": R.account_key(F.col("account_name")),
            "table_key": R.table_key(F.col("config_path")),
        }
    )


def _with_quarantine(configs: DataFrame) -> DataFrame:
    """Adds ``quarantine``: null for usable configs, else the reason."""
    keyed = _with_key_stats(_keyed(configs))
    return keyed.withColumn(
        "quarantine",
        F.when(is_blank(F.col("account")), F.lit(QUARANTINE_NO_ACCOUNT))
        .when(F.col("config_path") != F.col("first_path"), F.lit(QUARANTINE_DUPLICATE)),
    )


def _with_key_stats(keyed: DataFrame) -> DataFrame:
    """Adds ``first_path`` and ``copies`` of each (account, table) key: an
    aggregate (combined map-side) joined back, so no key is gathered whole."""
    stats = keyed.groupBy("account", "table_key").agg(
        F.min("config_path").alias("first_path"), F.count(F.lit(1)).alias("copies")
    )
    return keyed.join(stats, on=[keyed.account.eqNullSafe(stats.account), keyed.table_key.eqNullSafe(stats.table_key)]).select(
        keyed["*"], stats.first_path, stats.copies
    )


def registry(configs: DataFrame) -> DataFrame:
    """Usable configs with every derived field and the fields later steps need."""
    usable = _with_quarantine(configs).filter(F.col("quarantine").isNull())
    derived = usable.withColumns(
        {
            "active": R.is_active(F.col("status"), F.col("is_view"), F.col("view_name")),
            "shares": R.shares(F.col("share_privileges"), F.col("upload_to_ago"), F.col("upload_to_carto")),
            "viewer_schema": R.viewer_schema(F.col("account"), F.col("override_viewer_account")),
        }
    )
    derived = derived.withColumn(
        "compare_schema",
        R.compare_schema(F.col("account"), F.col("dept_managed_etl"), F.col("shares"), F.col("viewer_schema")),
    )
    return derived.select(
        "config_path",
        "account",
        F.col("table_key").alias("table_name"),
        F.col("table_name").alias("written_table_name"),
        "active",
        "shares",
        "viewer_schema",
        "compare_schema",
        *[F.col(c) for c in CARRIED_FIELDS],
    )


def load_registry(configs: DataFrame) -> DataFrame:
    """One row per usable config: key, activity, shares, viewer and compare schema."""
    return registry(configs).select(
        "config_path", "account", "table_name", "active", "shares", "viewer_schema", "compare_schema"
    )


def quarantined(configs: DataFrame) -> DataFrame:
    """The side table of configs the registry leaves out, with the reason."""
    return (
        _with_quarantine(configs)
        .filter(F.col("quarantine").isNotNull())
        .select(
            "config_path",
            F.col("account"),
            F.col("table_key").alias("table_name"),
            F.col("quarantine").alias("reason"),
        )
    )


def active(configs: DataFrame) -> DataFrame:
    """The full registry rows of active datasets (one per account and table)."""
    return registry(configs).filter(F.col("active"))


def active_datasets(configs: DataFrame) -> DataFrame:
    return active(configs).select("account", "table_name", "config_path")


def resolve_targets(configs: DataFrame) -> DataFrame:
    return active(configs).select(
        "account",
        "table_name",
        "shares",
        "viewer_schema",
        "compare_schema",
        (F.col("compare_schema") == F.col("account")).alias("self_compare"),
    )


def registry_duplicates(configs: DataFrame) -> DataFrame:
    """Configs sharing an (account, table) key with another config, and which
    one the registry keeps (the smallest path)."""
    keyed = _with_key_stats(_keyed(configs).filter(~is_blank(F.col("account"))))
    return (
        keyed.filter(F.col("copies") > 1)
        .select(
            "config_path",
            "account",
            F.col("table_key").alias("table_name"),
            (F.col("config_path") == F.col("first_path")).alias("kept"),
        )
    )


STATUSES = ("enabled", "disabled", "needs_review")


def registry_audit(configs: DataFrame, column_listing: DataFrame) -> DataFrame:
    """Config mistakes that silently change what is published, one row each:

    * UNKNOWN_STATUS: a status that is none of ``STATUSES``, so the dataset is off;
    * NAME_OVERRIDDEN: a table name other than the file's, which is ignored;
    * TARGET_CLASH: several active datasets publish to one table;
    * MISSING_INDEX_FIELD: an index field that the source table has no column for.
    """
    usable = registry(configs)
    live = usable.filter("active")

    def problem(found: DataFrame, name: str, detail: Column) -> DataFrame:
        return found.select("config_path", F.lit(name).alias("problem"), detail.alias("detail"))

    unknown = usable.filter(~F.coalesce(F.col("status").isin(*STATUSES), F.lit(False)))
    written = F.col("written_table_name")
    renamed = usable.filter(~is_blank(written) & (F.lower(written) != F.col("table_name")))
    target = ["viewer_schema", "table_name"]
    shared = live.groupBy(*target).agg(F.count(F.lit(1)).alias("configs")).filter("configs > 1")
    items = F.array_distinct(F.transform(F.split("index_fields", ","), strip_ws))
    wanted = live.select("config_path", F.col("account").alias("table_schema"), "table_name", F.explode(items).alias("column_name"))
    missing = wanted.filter("column_name <> ''").join(column_listing, ["table_schema", "table_name", "column_name"], "left_anti")
    return (
        problem(unknown, "UNKNOWN_STATUS", F.col("status"))
        .unionByName(problem(renamed, "NAME_OVERRIDDEN", written))
        .unionByName(problem(live.join(shared, target, "left_semi"), "TARGET_CLASH", F.concat_ws(".", *target)))
        .unionByName(problem(missing, "MISSING_INDEX_FIELD", F.col("column_name")))
    )
