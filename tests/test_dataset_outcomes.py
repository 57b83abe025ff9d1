"""Reports over a small invented database, against rows written by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from snapgate import jobs
from snapgate.session import scratch_folder
from snapgate.sources.tables import Tables
from tests.small_database import at, columns_of, config, database, rows_of, write_tables

ERRORS = {  # error, changed, source rows, published rows, largest source row version
    "same": (None, False, 3, 3, 12),
    "changed": (None, True, 3, 3, 12),
    "first_load": (None, True, 2, 0, 11),
    "unshared": (None, False, 2, 2, 11),
    "bad_definition": ("BAD_DEFINITION", None, 1, 1, 10),
    "bad_rowid": ("BAD_ROWID", None, None, 1, None),  # comes before the missing source
    "no_source": ("SOURCE_MISSING", None, None, 2, None),
    "no_target": ("TARGET_MISSING", None, 2, None, 11),
    "no_columns": ("NO_COLUMNS", None, 1, 1, 10),
    "mismatch": ("SCHEMA_MISMATCH", None, 1, 1, 10),
    "boolean": ("UNSUPPORTED_TYPE", None, 1, 1, 10),
    "empty": ("EMPTY_SOURCE", None, 0, 2, None),
    "too_few": ("TOO_FEW", True, 5, 10, 14),
    "too_many": ("TOO_MANY", True, 12, 10, 21),
    "half_registered": ("INCONSISTENT_REGISTRATION", False, 2, 2, 11),
}
PUBLISHED = {"same", "changed", "first_load", "unshared"}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    t = database()
    t["xmin_tracker"] = [
        {"table_owner": "parks", "table_name": "same", "xmin_num": 11, "row_count": 3, "recorded": at(9), "data_last_updated": at(1)},
        {"table_owner": "parks", "table_name": "changed", "xmin_num": 9, "row_count": 4, "recorded": at(9), "data_last_updated": at(20)},
        {"table_owner": "parks", "table_name": "empty", "xmin_num": 1, "row_count": 1, "recorded": at(9)},
        {"table_owner": "PARKS", "table_name": "too_few", "xmin_num": 1, "row_count": 10, "recorded": at(8), "data_last_updated": at(7)},
    ]
    return write_tables(tmp_path_factory.mktemp("outcomes"), **t)


def rows(df, *columns):
    return {tuple(r) for r in (df.select(*columns) if columns else df).collect()}


def test_every_error_code(spark, folder):
    found = rows(jobs.preflight_checks(spark, folder))
    wanted = {
        ("parks", name, "parks" if name == "unshared" else "viewer_parks", name == "unshared", *outcome) for name, outcome in ERRORS.items()
    }
    assert found == wanted


def test_outcomes_by_account(spark, folder):
    found = rows(jobs.account_status_summary(spark, folder), "status", "datasets", "source_rows")
    assert {("CHANGED", 2, 5), ("UNCHANGED", 2, 5), ("SOURCE_MISSING", 1, 0), ("TOO_MANY", 1, 12)} <= found
    assert len(found) == 13


def test_staged_tables(spark, folder):
    staged = {r[:2]: r[2:] for r in rows(jobs.stage_snapshots(spark, folder))}
    assert staged["parks", "same"] == (3, 12) and staged["viewer_parks", "first_load"] == (0, None)
    # Missing tables are not staged, nor is the published table of a dataset that is compared with itself.
    absent = {("parks", "no_source"), ("parks", "bad_rowid"), ("viewer_parks", "no_target"), ("viewer_parks", "unshared"), ("parks", "retired")}
    assert not absent & staged.keys() and len(staged) == 2 * len(ERRORS) - 4


def test_inventory(spark, folder):
    found = {r[1]: r[2:] for r in rows(jobs.dataset_inventory(spark, folder).drop("data_last_updated", "tracker_recorded"))}
    assert found["same"] == ("viewer_parks", "viewer_parks", True, True, "registered", 3)
    assert found["unshared"] == ("viewer_parks", "parks", True, True, "unregistered", 2)
    assert found["no_source"] == ("viewer_parks", "viewer_parks", False, True, "unregistered", 4)
    assert found["half_registered"][4] == "inconsistent" and len(found) == len(ERRORS)
    dated = jobs.dataset_inventory(spark, folder).filter("data_last_updated IS NOT NULL")
    assert {r[0] for r in rows(dated, "table_name")} == {"same", "changed"}


def test_self_compared(spark, folder):
    assert rows(jobs.self_compared_datasets(spark, folder)) == {("parks", "unshared", "NO_SHARES", True)}


def test_tracker_reports(spark, folder):
    orphans = rows(jobs.orphan_tracker_rows(spark, folder), "table_owner", "table_name")
    assert orphans == {("PARKS", "too_few")}
    newer = {r[1]: r[2:] for r in rows(jobs.rows_since_high_water_mark(spark, folder))}
    assert newer["same"] == (11, 1, 3) and newer["changed"] == (9, 3, 3) and newer["empty"] == (1, 0, 0) and newer["first_load"] == (None, 2, 2)
    assert rows(jobs.tracker_count_mismatch(spark, folder)) == {("parks", "changed", 4, 3), ("parks", "empty", 1, 2)}


def test_orphan_published_tables(spark, folder):
    assert rows(jobs.orphan_published_tables(spark, folder)) == {("viewer_parks", "retired", "viewer_parks", 4)}


def test_stale_datasets(spark, folder):
    found = {r[1]: (r[3], r[4]) for r in rows(jobs.stale_datasets(spark, folder, as_of=at(21, 11), days=15))}
    assert found["same"] == (19, "STALE") and found["empty"] == (None, "NEVER_CHANGED") and found["too_few"] == (None, "NO_TRACKER")
    assert "changed" not in found and len(found) == len(ERRORS) - 1
    assert "same" not in {r[1] for r in rows(jobs.stale_datasets(spark, folder, as_of=at(16), days=15))}


def test_freshness_lag(spark, folder):
    assert rows(jobs.approx_freshness_lag_quantiles(spark, folder, as_of=at(21))) == {("parks", 2, 1.0, 20.0)}


def _content(store, table):
    kept = store.rows().filter((F.col("table_schema") == "viewer_parks") & (F.col("table_name") == table))
    return sorted((r["objectid"], r["label"]) for r in kept.collect())


def test_undoing_a_run(spark, folder):
    root = scratch_folder(spark, "undo")
    store = jobs.publish_plan.PublishedStore(spark, f"{root}/published", base_rows=Tables(spark, folder).table_rows)
    before = {name: _content(store, name) for name in ERRORS}
    undone = {r["table_name"]: (r["rows_published"], r["rows_restored"]) for r in jobs.rollback_publish(spark, folder, root, "one").collect()}
    assert undone == {"same": (3, 3), "changed": (3, 3), "first_load": (2, 0), "unshared": (2, 1)}
    assert {name: _content(store, name) for name in ERRORS} == before
    # Again: nothing changes, and the answer is the same.
    version = store.manifest.current_version()
    assert rows(store.undo("one"), "table_name", "rows_published", "rows_restored") == {(name, *n) for name, n in undone.items()}
    assert store.manifest.current_version() == version and store.undo("never").count() == 0

    first = jobs.publish_snapshots(spark, folder, root, "two")
    assert {r[0] for r in rows(first, "table_name")} == PUBLISHED
    published = _content(store, "changed")
    assert published != before["changed"]
    jobs.publish_snapshots(spark, folder, root, "two")  # rerun: still undone to what was there before the run
    jobs.publish_snapshots(spark, folder, root, "three", force=[("parks", "too_few")])
    store.undo("three")
    assert _content(store, "changed") == published and len(_content(store, "too_few")) == 10
    store.undo("two")
    assert {name: _content(store, name) for name in ERRORS} == before


def test_missing_targets_are_created_once(spark, tmp_path):
    t = database()
    # Two more datasets that publish to one missing table; the smaller account's source counts.
    for account, extra in (("zoo", {"cage": "text"}), ("art", {"frame": "text"})):
        t["dataset_configs"].append(config("shared", account, override_viewer_account="parks"))
        t["table_listing"].append({"table_schema": account, "table_name": "shared", "tableowner": account, "table_type": "BASE TABLE"})
        t["column_listing"] += columns_of(account, "shared", **extra)
        t["table_rows"] += rows_of(account, "shared", 2)
    folder, root = write_tables(tmp_path, **t), scratch_folder(spark, "targets")
    created = rows(jobs.create_missing_targets(spark, folder, root))
    assert {r[1] for r in created} == {"no_target", "shared"} and {r[0] for r in created} == {"viewer_parks"}
    assert {r[2] for r in created if r[1] == "shared"} == {"objectid", "label", "amount", "frame"}
    assert ("viewer_parks", "no_target", "amount", 3, "double precision", "float8") in created
    assert jobs.create_missing_targets(spark, folder, root).count() == 0

    layer = jobs.targets.CreatedTables(spark, root)
    extended = {
        "table_listing": layer.with_tables(Tables(spark, folder).table_listing),
        "column_listing": layer.with_columns(Tables(spark, folder).column_listing),
    }
    (tmp_path / "next").mkdir()
    folder = write_tables(tmp_path / "next", **t | {name: [r.asDict() for r in df.collect()] for name, df in extended.items()})
    errors = {r[:2]: r[2] for r in rows(jobs.preflight_checks(spark, folder), "account", "table_name", "error")}
    assert errors["parks", "no_target"] is None and errors["art", "shared"] is None
    assert errors["parks", "mismatch"] == "SCHEMA_MISMATCH"  # an existing table is left alone
