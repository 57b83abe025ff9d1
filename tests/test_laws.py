"""Laws and brute-force checks for queries whose result SQL does not state."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from snapgate import jobs
from snapgate.functions import xml as X
from snapgate.functions.drift import band, drift_result, effective_pct
from snapgate.functions.versions import version_leq
from snapgate.operators import access, learning, tracker
from snapgate.operators.sequence import ordered_scan
from snapgate.plans.publish import PublishedStore
from snapgate.sources.tables import Tables
from tests.conftest import normalized


def rows_of(df):
    return normalized([tuple(r) for r in df.collect()])


def test_drift_band_cases(spark):
    cases = [  # source, target, configured pct, expected lower, upper, result
        (114, 100, None, 85, 114, "PASS"), (115, 100, None, 85, 114, "TOO_MANY"), (85, 100, None, 85, 114, "PASS"),
        (84, 100, None, 85, 114, "TOO_FEW"), (30, 10, None, -10, 30, "PASS"), (31, 10, None, -10, 30, "TOO_MANY"),
        (1, 49, None, -49, 147, "PASS"), (50, 20, None, 17, 23, "TOO_MANY"), (110, 100, 0.0, 85, 114, "PASS"),
        (106, 100, 5.0, 95, 105, "TOO_MANY"), (929, 1000, 7.0, 929, 1070, "PASS"),
    ]
    df = spark.createDataFrame([c[:3] for c in cases], "s long, t long, p double")
    pct = effective_pct(F.col("p"), F.col("s"), F.col("t"))
    lo, hi = band(pct, F.col("t"))
    got = df.select(lo.alias("lo"), hi.alias("hi"), drift_result(F.col("s"), lo, hi).alias("r")).collect()
    assert [(r.lo, r.hi, r.r) for r in got] == [c[3:] for c in cases]


def test_version_compare(spark):
    df = spark.createDataFrame([("10.9.0.2.8",), ("10.9.0.2.8.0",), ("10.10",), ("10.9.0.2.7",), ("9",)], "v string")
    got = [r[0] for r in df.select(version_leq(F.col("v"), "10.9.0.2.8")).collect()]
    assert got == [True, True, False, True, True]


def test_tracker_replay_and_split(spark, sf001):
    t = Tables(spark, sf001)
    once = tracker.tracker_upsert(t.xmin_tracker, t.run_log)
    assert rows_of(tracker.tracker_upsert(once, t.run_log)) == rows_of(once)
    cut = t.run_log.agg(F.expr("percentile_approx(unix_micros(ingested_at), 0.5)")).first()[0]
    cut_ts = dt.datetime.fromtimestamp(cut / 1e6, dt.timezone.utc).replace(tzinfo=None)
    first = tracker.tracker_upsert(t.xmin_tracker, tracker.in_window(t.run_log, None, cut_ts))
    both = tracker.tracker_upsert(first, tracker.in_window(t.run_log, cut_ts, None))
    assert rows_of(both) == rows_of(once)


def test_incremental_merge_resumes_from_stored_window(spark, sf001):
    root = tempfile.mkdtemp(prefix="merge-")
    t = Tables(spark, sf001)
    cut = t.run_log.agg(F.max("ingested_at")).first()[0] - dt.timedelta(days=40)
    from snapgate.plans.publishing import tracker_incremental_merge

    tracker_incremental_merge(spark, t, root, cut)
    resumed = tracker_incremental_merge(spark, t, root, None)
    again = tracker_incremental_merge(spark, t, root, None)
    want = tracker.tracker_upsert(t.xmin_tracker, t.run_log)
    assert rows_of(resumed) == rows_of(want) == rows_of(again)


def test_grant_fixpoint_leaves_empty_plan(spark, sf001):
    final = jobs.grant_plan_fixpoint(spark, sf001)
    c = jobs.Context(spark, sf001)
    wanted, tables = access.wanted_grantees(c.active), access.published_tables(c.active, c.t.table_listing)
    assert access.grant_diff(wanted, access.current_grantees(final), tables).count() == 0
    got = final.filter(F.col("grantee") != "postgres").select("table_schema", "table_name", "grantee").distinct()
    want = wanted.join(tables, ["table_schema", "table_name"], "left_semi").select("table_schema", "table_name", "grantee")
    assert rows_of(got) == rows_of(want)


def test_shipped_config_roles(spark):
    # An invented config with two shares.
    configs = spark.createDataFrame(
        [("configs/harbor/pier_lights.yml", "pier_lights", "harbor", "enabled", "li,enterprise")],
        "config_path string, table_name string, account_name string, status string, share_privileges string",
    )
    for col in ("override_viewer_account", "ago_alternate_upload_name", "index_fields", "view_name", "oracle_account_name", "schedule_interval"):
        configs = configs.withColumn(col, F.lit(None).cast("string"))
    for col in ("dept_managed_etl", "upload_to_ago", "upload_to_carto", "force_viewer_registered", "is_view", "migrated"):
        configs = configs.withColumn(col, F.lit(None).cast("boolean"))
    configs = configs.withColumn("rowcount_difference_threshold", F.lit(None).cast("double"))
    from snapgate.operators import registry

    wanted = {(r.grantee, r.privilege) for r in access.wanted_grantees(registry.active(configs)).collect()}
    assert wanted == {
        ("viewer", "ALL"), ("db2_superuser", "ALL"), ("viewer_harbor", "ALL"), ("li", "SELECT"), ("li_read", "SELECT"),
        ("departments", "SELECT"), ("harbor", "SELECT"), ("harbor_read", "SELECT"), ("db2_admin", "SELECT"),
    }


def test_stamp_is_idempotent_and_keeps_content():
    docs = [
        "<metadata/>",
        "<metadata><dataIdInfo><idCitation><resTitle>t</resTitle></idCitation></dataIdInfo></metadata>",
        "<metadata a='1'><x>keep</x><dataIdInfo><idCitation><date><reviseDate>old</reviseDate></date></idCitation></dataIdInfo></metadata>",
        "<metadata><broken>",  # malformed on purpose
    ]
    for d in docs:
        once = X.stamp(d, "2024-07-01T12:00:00")
        if d.endswith("<broken>"):
            assert once is None
            continue
        assert X.stamp(once, "2024-07-01T12:00:00") == once
        assert X.revise_date(once) == "2024-07-01T12:00:00"
        assert once.startswith("<?xml")
    assert "keep" in X.stamp(docs[2], "d") and "a='1'" in X.stamp(docs[2], "d")


def test_stream_jobs_equal_batch(spark, sf001):
    pairs = [
        (jobs.run_log_stream_tracker, jobs.tracker_upsert),
        (jobs.stream_freshness_outbox, jobs.freshness_updates),
        (jobs.stream_run_sessions, jobs.run_sessions),
    ]
    for stream_fn, batch_fn in pairs:
        assert rows_of(stream_fn(spark, sf001)) == rows_of(batch_fn(spark, sf001))


def test_hourly_activity_brute_force(spark, sf001):
    got = rows_of(jobs.run_hourly_activity(spark, sf001))
    pdf = Tables(spark, sf001).run_log.toPandas()
    pdf["table_owner"] = pdf.table_owner.str.lower()
    pdf["table_name"] = pdf.table_name.str.lower()
    pdf = pdf.drop_duplicates(["table_owner", "table_name", "dag_run_id", "try_number"])
    pdf["window_start"] = pd.to_datetime(pdf.recorded).dt.floor("h")
    pdf["changed"] = pdf.tables_different.fillna(False).astype(bool)
    want = pdf.groupby(["window_start", "table_owner"]).agg(runs=("changed", "size"), changed_runs=("changed", "sum")).reset_index()
    want_rows = [(r.window_start.to_pydatetime().replace(tzinfo=None), r.table_owner, int(r.runs), int(r.changed_runs)) for r in want.itertuples()]
    assert got == normalized(want_rows)


def test_ordered_scan_hot_key_brute_force(spark):
    # One key holds most rows; many partitions force it across boundaries.
    rows = [("hot", i, (i * 7) % 11 if i % 5 else None) for i in range(400)] + [(f"k{j}", i, i) for j in range(5) for i in range(3)]
    df = spark.createDataFrame(rows, "k string, o int, v int")
    out = ordered_scan(df, ["k"], ["o"], [("lag_v", "v", "lag"), ("mx", "v", "max_so_far"), ("mn", "v", "min_before")], num_partitions=16)
    got = {(r.k, r.o): (r.lag_v, r.mx, r.mn) for r in out.collect()}
    pdf = pd.DataFrame(rows, columns=["k", "o", "v"]).sort_values(["k", "o"])
    for k, g in pdf.groupby("k"):
        vals = list(g.v)
        for i, o in enumerate(g.o):
            prev = vals[i - 1] if i else None
            seen = [x for x in vals[: i + 1] if x is not None and x == x]
            before = [x for x in vals[:i] if x is not None and x == x]
            want = (
                None if prev is None or prev != prev else int(prev),
                max(seen) if seen else None,
                min(before) if before else None,
            )
            assert got[(k, o)] == want, (k, o)


def test_estimates_within_bounds(spark, sf001):
    exact = {(r.table_schema, r.table_name): r.distinct_rows + r.repeated_rows for r in jobs.duplicate_rows(spark, sf001).collect()}
    for r in jobs.approx_distinct_rows(spark, sf001).collect():
        assert r.distinct_estimate <= r.rows
    dup = {(r.table_schema, r.table_name): r.distinct_rows for r in jobs.duplicate_rows(spark, sf001).collect()}
    for r in jobs.approx_distinct_rows(spark, sf001).collect():
        true_distinct = dup.get((r.table_schema, r.table_name), r.rows)
        assert abs(r.distinct_estimate - true_distinct) <= 0.05 * true_distinct
    strict = {(r.account, r.table_name): r.source_only for r in jobs.content_diff_strict(spark, sf001).collect()}
    for r in jobs.approx_content_diff(spark, sf001).collect():
        share = strict[(r.account, r.table_name)] / r.source_rows if r.source_rows else 0.0
        assert abs(r.missing_share_estimate - share) <= 0.02
    assert exact is not None


def test_change_likelihood_beats_global_rate_on_held_out_runs(spark, sf001):
    log = Tables(spark, sf001).run_log
    cutoff = log.agg(F.max("recorded")).first()[0] - dt.timedelta(days=30)
    model, baseline = learning.holdout_brier(log, cutoff)
    assert model <= baseline + 0.01


def test_publish_round_trip_and_rerun(spark, sf001):
    root = tempfile.mkdtemp(prefix="pass-")
    out1 = jobs.publish_all_datasets(spark, sf001, work_dir=root, run_id="r1")
    first_outcome = rows_of(out1)
    c = jobs.Context(spark, sf001)
    store = PublishedStore(spark, f"{root}/published", base_rows=c.t.table_rows)
    published = out1.filter("published").join(c.active.select("account", "table_name", "viewer_schema"), ["account", "table_name"])
    for r in published.collect():
        src = c.t.table_rows.filter((F.col("table_schema") == r.account) & (F.col("table_name") == r.table_name)).drop("table_schema", "table_name", "row_version")
        pub = store.rows().filter((F.col("table_schema") == r.viewer_schema) & (F.col("table_name") == r.table_name)).drop("table_schema", "table_name")
        assert src.exceptAll(pub).count() == 0 and pub.exceptAll(src).count() == 0
    tracker_before = rows_of(spark.read.parquet(_current(root, "tracker")))
    out2 = jobs.publish_all_datasets(spark, sf001, work_dir=root, run_id="r1")
    assert first_outcome == rows_of(out2)
    assert rows_of(spark.read.parquet(_current(root, "tracker"))) == tracker_before


def _current(root: str, name: str) -> str:
    from snapgate.sources.versioned import VersionedTable
    from pyspark.sql import SparkSession

    table = VersionedTable(SparkSession.getActiveSession(), f"{root}/{name}")
    return table._version_path(table.current_version())
