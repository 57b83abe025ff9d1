"""The preflight report: one row per active dataset with the change verdict,
counts, high-water mark and the winning error.

Cheap checks run first and decide what the expensive one reads: registration,
presence, columns, schema and types come from the catalogs; counts and marks
from one narrow aggregation over ``table_rows``; only datasets with no hard
failure, equal non-zero counts and a real comparison target have their rows
compared.  One dataset's failure is a value in its row, never an exception, so
it cannot stop the others.

Error codes by rank (the first hard failure, ranks 1-7, wins over later checks):

1. BAD_DEFINITION  2. BAD_ROWID  3. SOURCE_MISSING, TARGET_MISSING  4. NO_COLUMNS
5. SCHEMA_MISMATCH  6. UNSUPPORTED_TYPE  7. EMPTY_SOURCE  8. TOO_FEW, TOO_MANY
9. INCONSISTENT_REGISTRATION
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgate.functions.drift import band, drift_result, effective_pct
from snapgate.operators import catalog, compare, snapshots

HARD_ERRORS = (
    "BAD_DEFINITION",
    "BAD_ROWID",
    "SOURCE_MISSING",
    "TARGET_MISSING",
    "NO_COLUMNS",
    "SCHEMA_MISMATCH",
    "UNSUPPORTED_TYPE",
    "EMPTY_SOURCE",
)

REPORT_COLUMNS = (
    "account",
    "table_name",
    "target_schema",
    "self_compare",
    "error",
    "changed",
    "source_rows",
    "target_rows",
    "high_water",
)


def _flag(df: DataFrame, name: str) -> DataFrame:
    return df.select("account", "table_name").dropDuplicates().withColumn(name, F.lit(True))


def preflight_checks(
    active: DataFrame,
    table_listing: DataFrame,
    column_listing: DataFrame,
    table_rows: DataFrame,
    sde_registry: DataFrame,
    gdb_items: DataFrame,
    version: str | None,
    registry_rows: int,
) -> DataFrame:
    keys = ["account", "table_name"]
    presence = catalog.table_presence(active, table_listing)
    audit = catalog.registration_audit(active, sde_registry, gdb_items)
    identity = catalog.registered_identity(active, audit, sde_registry, gdb_items).select(
        *keys, F.col("result").alias("identity")
    )
    schema_bad = _flag(catalog.schema_diff(active, table_listing, column_listing), "schema_bad")
    type_bad = _flag(catalog.type_policy(active, audit, column_listing, version), "type_bad")
    col_counts = column_listing.groupBy("table_schema", "table_name").agg(F.count(F.lit(1)).alias("n_cols"))
    stats = snapshots.table_stats(table_rows)

    base = (
        active.select(*keys, "rowcount_difference_threshold")
        .join(presence, keys)
        .join(audit.select(*keys, "state"), keys)
        .join(identity, keys, "left")
        .join(schema_bad, keys, "left")
        .join(type_bad, keys, "left")
        .join(
            col_counts.select(F.col("table_schema").alias("account"), "table_name", F.col("n_cols").alias("src_cols")),
            keys,
            "left",
        )
        .join(
            col_counts.select(F.col("table_schema").alias("compare_schema"), "table_name", F.col("n_cols").alias("tgt_cols")),
            ["compare_schema", "table_name"],
            "left",
        )
        .join(
            stats.select(
                F.col("table_schema").alias("account"), "table_name", F.col("row_count").alias("src_n"), "high_water"
            ),
            keys,
            "left",
        )
        .join(
            stats.select(F.col("table_schema").alias("compare_schema"), "table_name", F.col("row_count").alias("tgt_n")),
            ["compare_schema", "table_name"],
            "left",
        )
    )
    src_exists, tgt_exists = F.col("source_exists"), F.col("target_exists")
    base = base.withColumns(
        {
            "source_rows": F.when(src_exists, F.coalesce("src_n", F.lit(0))).cast("long"),
            "target_rows": F.when(tgt_exists, F.coalesce("tgt_n", F.lit(0))).cast("long"),
            "high_water": F.when(src_exists, F.col("high_water")),
            "self_compare": F.col("compare_schema") == F.col("account"),
        }
    )
    hard = F.coalesce(
        F.when(F.col("identity") == "BAD_DEFINITION", F.lit("BAD_DEFINITION")),
        F.when(F.col("identity") == "BAD_ROWID", F.lit("BAD_ROWID")),
        F.when(~src_exists, F.lit("SOURCE_MISSING")),
        F.when(~tgt_exists, F.lit("TARGET_MISSING")),
        F.when(F.coalesce("src_cols", F.lit(0)) == 0, F.lit("NO_COLUMNS")),
        F.when(F.coalesce("tgt_cols", F.lit(0)) == 0, F.lit("NO_COLUMNS")),
        F.when(F.col("schema_bad"), F.lit("SCHEMA_MISMATCH")),
        F.when(F.col("type_bad"), F.lit("UNSUPPORTED_TYPE")),
        F.when(F.col("source_rows") == 0, F.lit("EMPTY_SOURCE")),
    )
    pct = effective_pct(F.col("rowcount_difference_threshold"), F.col("source_rows"), F.col("target_rows"))
    lower, upper = band(pct, F.col("target_rows"))
    drift = F.when(
        (F.col("target_rows") > 0) & (F.col("source_rows") != F.col("target_rows")),
        drift_result(F.col("source_rows"), lower, upper),
    )
    # Pinned: every task that compares rows would otherwise report the metrics of
    # all the joins above to Spark's driver, some megabytes for each task.
    checked = base.withColumns({"hard_error": hard, "drift": drift}).checkpoint()

    # Rows are compared only where nothing else has decided the verdict.
    to_compare = checked.filter(
        F.col("hard_error").isNull()
        & (F.col("source_rows") == F.col("target_rows"))
        & ~F.col("self_compare")
    ).select(*keys, "compare_schema")
    sides = compare.side_map(to_compare, column_listing)
    mult = compare.multiplicities(compare.tagged_rows(table_rows, sides, registry_rows))
    diff = compare.content_diff(to_compare, mult)

    out = checked.join(diff, keys, "left")
    changed = (
        F.when(F.col("hard_error").isNotNull(), F.lit(None).cast("boolean"))
        .when(F.col("self_compare"), F.lit(False))
        .when(F.col("target_rows") == 0, F.lit(True))
        .when(F.col("source_rows") != F.col("target_rows"), F.lit(True))
        .otherwise(F.coalesce(F.col("diff_rows"), F.lit(0)) > 0)
    )
    error = F.coalesce(
        F.col("hard_error"),
        F.when(F.col("drift").isin("TOO_FEW", "TOO_MANY"), F.col("drift")),
        F.when(F.col("state") == "inconsistent", F.lit("INCONSISTENT_REGISTRATION")),
    )
    return out.select(
        "account",
        "table_name",
        F.col("compare_schema").alias("target_schema"),
        "self_compare",
        error.alias("error"),
        changed.alias("changed"),
        "source_rows",
        "target_rows",
        "high_water",
    )


def account_status_summary(report: DataFrame) -> DataFrame:
    """Preflight outcomes rolled up per account and status."""
    status = F.coalesce(
        F.col("error"), F.when(F.col("changed"), F.lit("CHANGED")).otherwise(F.lit("UNCHANGED"))
    )
    return report.groupBy("account", status.alias("status")).agg(
        F.count(F.lit(1)).alias("datasets"), F.coalesce(F.sum("source_rows"), F.lit(0)).cast("long").alias("source_rows")
    )
