"""Each query against its expected-result SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from snapgate import jobs
from snapgate.operators import catalog_sql, compare_sql, history_sql, registry_sql
from tests.conftest import assert_same_rows, data_root, duck_for

CASES = {
    "load_registry": (jobs.load_registry, registry_sql.LOAD_REGISTRY_SQL),
    "active_datasets": (jobs.active_datasets, registry_sql.ACTIVE_DATASETS_SQL),
    "resolve_targets": (jobs.resolve_targets, registry_sql.RESOLVE_TARGETS_SQL),
    "registry_duplicates": (jobs.registry_duplicates, registry_sql.REGISTRY_DUPLICATES_SQL),
    "column_catalog": (jobs.column_catalog, catalog_sql.COLUMN_CATALOG_SQL),
    "table_presence": (jobs.table_presence, catalog_sql.TABLE_PRESENCE_SQL),
    "schema_diff": (jobs.schema_diff, catalog_sql.SCHEMA_DIFF_SQL),
    "schema_drift_summary": (jobs.schema_drift_summary, catalog_sql.SCHEMA_DRIFT_SUMMARY_SQL),
    "registration_audit": (jobs.registration_audit, catalog_sql.REGISTRATION_AUDIT_SQL),
    "registered_identity": (jobs.registered_identity, catalog_sql.REGISTERED_IDENTITY_SQL),
    "type_policy": (jobs.type_policy, catalog_sql.TYPE_POLICY_SQL),
    "owner_drift": (jobs.owner_drift, catalog_sql.OWNER_DRIFT_SQL),
    "unregistered_spatial_tables": (jobs.unregistered_spatial_tables, catalog_sql.UNREGISTERED_SPATIAL_TABLES_SQL),
    "row_counts": (jobs.row_counts, compare_sql.ROW_COUNTS_SQL),
    "high_water_mark": (jobs.high_water_mark, compare_sql.HIGH_WATER_MARK_SQL),
    "largest_tables": (jobs.largest_tables, compare_sql.LARGEST_TABLES_SQL),
    "content_diff": (jobs.content_diff, compare_sql.CONTENT_DIFF_SQL),
    "content_diff_strict": (jobs.content_diff_strict, compare_sql.CONTENT_DIFF_STRICT_SQL),
    "content_diff_rows": (jobs.content_diff_rows, compare_sql.CONTENT_DIFF_ROWS_SQL),
    "duplicate_rows": (jobs.duplicate_rows, compare_sql.DUPLICATE_ROWS_SQL),
    "rowcount_drift": (jobs.rowcount_drift, compare_sql.ROWCOUNT_DRIFT_SQL),
    "change_verdict": (jobs.change_verdict, compare_sql.CHANGE_VERDICT_SQL),
    "read_snapshot": (jobs.read_snapshot, compare_sql.READ_SNAPSHOT_SQL),
    "comparable_projection": (jobs.comparable_projection, compare_sql.COMPARABLE_PROJECTION_SQL),
    "rowcount_history": (jobs.rowcount_history, history_sql.ROWCOUNT_HISTORY_SQL),
    "drift_band_backtest": (jobs.drift_band_backtest, history_sql.DRIFT_BAND_BACKTEST_SQL),
    "xmin_regressions": (jobs.xmin_regressions, history_sql.XMIN_REGRESSIONS_SQL),
    "late_runs": (jobs.late_runs, history_sql.LATE_RUNS_SQL),
    "duplicate_runs": (jobs.duplicate_runs, history_sql.DUPLICATE_RUNS_SQL),
    "change_frequency": (jobs.change_frequency, history_sql.CHANGE_FREQUENCY_SQL),
    "top_changing_datasets": (jobs.top_changing_datasets, history_sql.TOP_CHANGING_DATASETS_SQL),
    "run_sessions": (jobs.run_sessions, history_sql.RUN_SESSIONS_SQL),
}


def folders():
    out = ["sf0.01"]
    if os.path.isdir(os.path.join(data_root(), "..", "odd")) or os.path.isdir(os.path.join(data_root(), "odd")):
        out.append("odd")
    return out


def _dir(name: str) -> str:
    for cand in (os.path.join(data_root(), name), os.path.join(data_root(), "..", name)):
        if os.path.isdir(cand):
            return cand
    pytest.skip(f"{name} tables not available")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_expected_sql(spark, name, folder):
    tables_dir = _dir(folder)
    fn, sql = CASES[name]
    want = duck_for(tables_dir).execute(sql).fetchall()
    assert_same_rows(fn(spark, tables_dir), want)
