"""Audits of configs, contents, runs and access, on small invented tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from snapgate import jobs
from snapgate.functions.rows import json_by_meaning
from snapgate.operators import access, compare, freshness, history, learning, registry, tracker
from snapgate.sources.tables import SCHEMAS, Tables
from tests.conftest import normalized


def table(spark, name: str, *rows: dict):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 3, n)


def rows_of(df, *columns: str) -> set:
    return {tuple(r) for r in df.select(*columns).collect()}


def config(path: str, account: str = "harbor", **fields) -> dict:
    return {"config_path": f"configs/{path}.yml", "account_name": account, "status": "enabled", "share_privileges": "li"} | fields


def test_registry_audit_names_each_mistake(spark):
    configs = table(
        spark, "dataset_configs",
        config("a/piers", table_name="PIERS", index_fields="label, ,gone,gone"),
        config("a/docks", status="Enabled", index_fields="gone"),
        config("a/cranes", status=None),
        config("a/buoys", table_name="old_buoys"),
        config("b/buoys", account="river", override_viewer_account="harbor"),
        config("a/locks", status="disabled"),
    )
    columns = table(spark, "column_listing", {"table_schema": "harbor", "table_name": "piers", "column_name": "label"})
    found = rows_of(registry.registry_audit(configs, columns), "config_path", "problem", "detail")
    assert found == {
        ("configs/a/piers.yml", "MISSING_INDEX_FIELD", "gone"),
        ("configs/a/docks.yml", "UNKNOWN_STATUS", "Enabled"),
        ("configs/a/cranes.yml", "UNKNOWN_STATUS", None),
        ("configs/a/buoys.yml", "NAME_OVERRIDDEN", "old_buoys"),
        ("configs/a/buoys.yml", "TARGET_CLASH", "viewer_harbor.buoys"),
        ("configs/b/buoys.yml", "TARGET_CLASH", "viewer_harbor.buoys"),
    }


def test_double_loads_takes_the_common_divisor(spark):
    held = {"twice": [1, 1, 2, 2], "uneven": [1, 1, 1, 1, 2, 2], "once": [1, 1, 2], "nulls": [None] * 6}
    rows = [{"table_schema": "s", "table_name": t, "unit_count": v, "objectid": i} for t, vs in held.items() for i, v in enumerate(vs)]
    found = compare.double_loads(table(spark, "table_rows", *rows))
    assert rows_of(found, "table_name", "row_count", "loads", "single_rows") == {("twice", 4, 2, 2), ("uneven", 6, 2, 3), ("nulls", 6, 6, 1)}


def sides(spark, source: list[dict], target: list[dict]):
    """One compared dataset that lists label and amount: its pair, columns and tagged rows."""
    key = {"table_name": "piers"}
    rows = [key | {"table_schema": "harbor"} | r for r in source] + [key | {"table_schema": "viewer_harbor"} | r for r in target]
    pairs = spark.createDataFrame([("harbor", "piers", "viewer_harbor")], "account string, table_name string, compare_schema string")
    columns = table(spark, "column_listing", *[key | {"table_schema": "harbor", "column_name": c} for c in ("label", "amount", "objectid")])
    tagged = compare.tagged_rows(table(spark, "table_rows", *rows), compare.side_map(pairs, columns, include_self=True), 1)
    return pairs, columns, tagged


def test_changed_columns_compares_each_column_by_itself(spark):
    source = [{"label": "a", "amount": 0.0}, {"label": "a", "amount": float("nan")}, {"label": "b"}]
    target = [{"label": "a", "amount": -0.0}, {"label": "b", "amount": float("nan")}, {"label": "c", "amount": 1.0}]
    found = compare.changed_columns(*sides(spark, source, target))
    assert rows_of(found, "column_name", "source_only", "target_only", "source_nulls", "target_nulls") == {
        ("label", 1, 1, 0, 0), ("amount", 1, 1, 1, 0),
    }
    empty = compare.changed_columns(*sides(spark, [], []))
    assert rows_of(empty, "column_name", "source_only", "source_nulls") == {("label", 0, 0), ("amount", 0, 0)}


def test_content_estimate_counts_every_source_row(spark, sf001):
    counts = rows_of(jobs.row_counts(spark, sf001), "table_schema", "table_name", "row_count")
    found = rows_of(jobs.approx_content_diff(spark, sf001), "account", "table_name", "source_rows")
    assert found and found <= counts


def test_failing_datasets_count_runs_since_the_last_verdict(spark):
    def run(name, number, verdict, recorded, attempt=1):
        return {"table_owner": "Harbor", "table_name": name, "dag_run_id": f"r{number}", "try_number": attempt, "tables_different": verdict, "recorded": recorded}

    log = table(
        spark, "run_log",
        run("piers", 1, False, day(1)), run("piers", 2, None, day(2)), run("piers", 3, None, day(3)), run("piers", 3, None, day(4), 2),
        run("docks", 1, None, day(1)), run("docks", 1, True, day(2), 2),  # the retry reached a verdict
        run("cranes", 1, None, day(5)),
        run("retired", 1, None, day(5)),
    )
    active = spark.createDataFrame([("harbor", t) for t in ("piers", "docks", "cranes", "unused")], "account string, table_name string")
    found = history.failing_datasets(log, active, 4)
    assert rows_of(found, "table_name", "failed_runs", "failing_since", "last_verdict") == {
        ("piers", 2, day(2), day(1)), ("cranes", 1, day(5), None),
    }


def test_unmanaged_access_lists_what_no_plan_revokes(spark):
    def grant(schema, name, grantee, privilege):
        return {"table_schema": schema, "table_name": name, "grantee": grantee, "privilege_type": privilege}

    grants = table(
        spark, "role_grants",
        grant("viewer_harbor", "old", "li", "SELECT"), grant("viewer_harbor", "old", "li", "INSERT"), grant("viewer_harbor", "old", "postgres", "SELECT"),
        grant("viewer_harbor", "gone", "li", "SELECT"), grant("viewer_harbor", "piers", "li", "SELECT"), grant("harbor", "old", "li", "SELECT"),
    )
    active = spark.createDataFrame([("viewer_harbor", "piers")], "viewer_schema string, table_name string")
    listing = table(spark, "table_listing", {"table_schema": "viewer_harbor", "table_name": "old"})
    found = access.unmanaged_access(grants, active, listing).collect()
    assert {(r.table_name, r.grantee, tuple(r.privileges), r.table_exists) for r in found} == {
        ("old", "li", ("INSERT", "SELECT"), True), ("gone", "li", ("SELECT",), False),
    }


def test_tracker_history_ends_at_the_tracker(spark, sf001):
    t = Tables(spark, sf001)
    steps = tracker.tracker_history(t.xmin_tracker, t.run_log).persist()
    keys = ["table_owner", "table_name"]
    order = F.struct("arrived_at", "dag_run_id", "try_number")
    facts = ["xmin_num", "status", "row_count", "recorded", "data_last_updated"]
    last = steps.groupBy(*keys).agg(F.max_by(F.struct(*facts), order).alias("f")).select(*keys, "f.*")
    want = tracker.tracker_upsert(t.xmin_tracker, t.run_log).join(last, keys, "left_semi").select(*last.columns)
    assert normalized(map(tuple, last.collect())) == normalized(map(tuple, want.collect()))
    repeated = tracker.tracker_history(t.xmin_tracker, t.run_log.unionByName(t.run_log))
    assert repeated.exceptAll(steps).isEmpty() and steps.exceptAll(repeated).isEmpty()


def test_tracker_history_of_a_late_and_an_ignored_run(spark):
    def run(number, recorded, arrived, rows, changed=True):
        return {"table_owner": "Harbor", "table_name": "piers", "dag_run_id": f"r{number}", "try_number": 1, "tables_different": changed,
                "xmin_num": number, "row_count": rows, "recorded": recorded, "ingested_at": arrived}

    log = table(spark, "run_log", run(2, day(2), day(2), 20), run(1, day(1), day(3), 10), run(3, day(3), day(4), None))
    found = tracker.tracker_history(table(spark, "xmin_tracker"), log)
    assert rows_of(found, "dag_run_id", "prev_row_count", "row_count", "data_last_updated", "changed") == {
        ("r2", None, 20, day(2), True), ("r1", 20, 20, day(2), False), ("r3", 20, 20, day(2), False),
    }


def test_resync_stamps_each_record_once(spark):
    keys = "account string, table_name string"
    active = spark.createDataFrame([("harbor", t) for t in ("piers", "docks", "cranes")], keys)
    stored = table(
        spark, "xmin_tracker",
        {"table_owner": "harbor", "table_name": "piers", "data_last_updated": day(1)},
        {"table_owner": "harbor", "table_name": "docks", "data_last_updated": day(12)},
        {"table_owner": "harbor", "table_name": "cranes"},
    )
    catalog = spark.createDataFrame([("harbor", "piers", "c1"), ("harbor", "docks", "c1"), ("harbor", "cranes", "c2")], f"{keys}, catalog_id string")
    portal = spark.createDataFrame([("harbor", "piers", "p1"), ("harbor", "docks", None)], f"{keys}, item_id string")
    items = table(spark, "portal_items", {"id": "p1", "metadata_xml": "<metadata/>"})
    found = {r.record_id: r for r in freshness.resync_freshness(spark, active, stored, catalog, portal, items).collect()}
    # New York changes to daylight saving time on 10 March 2024.
    assert {k: (r.datasets, r.local_time) for k, r in found.items()} == {"c1": (2, "2024-03-11T20:00:00Z"), "p1": (1, "2024-02-29T19:00:00")}
    assert found["c1"].metadata_xml is None and "2024-02-29T19:00:00" in found["p1"].metadata_xml


def test_json_compares_by_meaning():
    same = [('{"a": 1, "b": [1e2]}', '{"b":[100],"a":1.0}'), ("-0", "0.0"), ('"\\u0061"', '"a"'), ("12300", "1.23e4")]
    assert all(json_by_meaning(a) == json_by_meaning(b) for a, b in same)
    differ = [('{"a":1} junk', '{"a":1}'), ('"1"', "1"), ("[1,2]", "[2,1]"), ("9007199254740993", "9007199254740992"), ("true", "1"), ("NaN", "null")]
    assert all(json_by_meaning(a) != json_by_meaning(b) for a, b in differ)


def test_a_short_history_has_a_learned_band(spark):
    steps = [("long", 100, 100 + i % 2) for i in range(40)] + [("short", 100, 900)]
    rows = [("harbor", name, f"r{i}", 1, before, after) for i, (name, before, after) in enumerate(steps)]
    runs = spark.createDataFrame(rows, "table_owner string, table_name string, dag_run_id string, try_number int, prev_row_count long, row_count long")
    assert rows_of(learning.learned_rowcount_band(runs), "table_name", "row_count") == {("short", 900)}
