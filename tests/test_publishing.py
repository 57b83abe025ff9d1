"""What publishing, control tables and streams promise about rows they are not asked to change."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from snapgate import jobs
from snapgate.functions import xml
from snapgate.plans.publish import ENTRY, PublishedStore
from snapgate.session import scratch_folder
from snapgate.sources.versioned import VersionedTable
from tests.small_database import columns_of, config, rows_of, write_tables

KEY = ["table_schema", "table_name"]


def _counts(store: PublishedStore) -> dict:
    return {(r["table_schema"], r["table_name"]): r["count"] for r in store.rows().groupBy(*KEY).count().collect()}


def test_publishing_one_dataset_leaves_all_others(spark, sf0001):
    root = scratch_folder(spark, "publish-test")
    everything = jobs.publish_all_datasets(spark, sf0001, work_dir=root)
    store = PublishedStore(spark, f"{root}/published", base_rows=jobs.Context(spark, sf0001).t.table_rows)
    before = _counts(store)
    one = everything.filter("published").orderBy("account", "table_name").first()
    again = jobs.publish_one_dataset(spark, sf0001, one["account"], one["table_name"], work_dir=root)
    assert [(r["account"], r["table_name"]) for r in again.collect()] == [(one["account"], one["table_name"])]
    assert _counts(store) == before
    assert jobs.publish_one_dataset(spark, sf0001, "nobody", "nothing", work_dir=root).count() == 0
    assert _counts(store) == before


def test_a_table_whose_copy_is_short_keeps_its_rows(spark, sf0001):
    base = jobs.Context(spark, sf0001).t.table_rows
    store = PublishedStore(spark, scratch_folder(spark, "short-copy"), base_rows=base)
    tables = base.groupBy(*KEY).count().orderBy(*KEY).limit(2).collect()
    before = _counts(store)
    rows = base.join(spark.createDataFrame([r[:2] for r in tables], KEY), KEY, "left_semi")
    expected = spark.createDataFrame([(*tables[0][:2], tables[0]["count"]), (*tables[1][:2], tables[1]["count"] + 1)], [*KEY, "rows"])
    assert [tuple(r)[:2] for r in store.publish(rows, expected, "r").collect()] == [tuple(tables[0][:2])]
    assert _counts(store) == before


def test_many_small_tables_share_files_and_reports(spark, tmp_path):
    tables = [f"t{i}" for i in range(40)]
    schemas = ("parks", "viewer_parks")
    listing = [{"table_schema": s, "table_name": t, "tableowner": s, "table_type": "BASE TABLE"} for t in tables for s in schemas]
    folder = write_tables(
        tmp_path,
        dataset_configs=[config(t) for t in tables],
        table_listing=listing,
        column_listing=[c for t in tables for s in schemas for c in columns_of(s, t)],
        table_rows=[r for t in tables for s in schemas for r in rows_of(s, t, 2)],
        sde_version=[{"description": "10.9.1 Geodatabase"}],
    )
    root = scratch_folder(spark, "small-tables")
    found = jobs.publish_all_datasets(spark, folder, work_dir=root)
    assert found.filter("published AND NOT changed AND source_rows = 2").count() == len(tables)
    for part in ("stage", "published/rows"):
        assert len(spark.read.parquet(f"{root}/{part}").inputFiles()) <= 8
    # The tasks that compare rows report the metrics of few joins, not of every check.
    report = jobs._preflight(jobs.Context(spark, folder))
    assert report._jdf.queryExecution().executedPlan().toString().count("Join") <= 10


def test_tables_published_one_folder_each_are_still_read(spark, sf0001):
    base = jobs.Context(spark, sf0001).t.table_rows
    root = scratch_folder(spark, "folders")
    store = PublishedStore(spark, root, base_rows=base)
    first, second = (tuple(r) for r in base.groupBy(*KEY).count().orderBy(*KEY).limit(2).collect())
    earlier = f"{root}/data/run=a-000000000000"
    base.filter((F.col(KEY[0]) == first[0]) & (F.col(KEY[1]) == first[1])).limit(1).write.partitionBy(*KEY).parquet(earlier)
    store.manifest.write(spark.createDataFrame([(*first[:2], "a-000000000000", earlier, 1, None)], ENTRY))
    before = _counts(store)
    assert before[first[:2]] == 1
    rows = base.filter((F.col(KEY[0]) == second[0]) & (F.col(KEY[1]) == second[1]))
    store.publish(rows, spark.createDataFrame([second], [*KEY, "rows"]), "b")
    assert _counts(store) == before


def test_control_tables_are_written(spark, sf0001):
    root = scratch_folder(spark, "control-test")
    jobs.load_registry(spark, sf0001, f"{root}/quarantine")
    assert "reason" in " ".join(spark.read.parquet(f"{root}/quarantine").columns)
    tracker = jobs.tracker_upsert(spark, sf0001, root)
    assert VersionedTable(spark, f"{root}/tracker").read().count() == tracker.count() > 0
    plan = jobs.reconcile_grants(spark, sf0001, f"{root}/plan")
    assert spark.read.parquet(f"{root}/plan").count() == plan.count() > 0
    outbox = jobs.freshness_updates(spark, sf0001, outbox_path=f"{root}/outbox")
    assert spark.read.parquet(f"{root}/outbox").count() == outbox.count() > 0


def test_run_log_streams_alike_as_file_and_as_folder(spark, sf0001, tmp_path):
    for name in os.listdir(sf0001):
        if name != "run_log.parquet":
            os.symlink(os.path.join(sf0001, name), tmp_path / name)
    (tmp_path / "run_log.parquet").mkdir()
    shutil.copy(os.path.join(sf0001, "run_log.parquet"), tmp_path / "run_log.parquet" / "part-0.parquet")
    whole, parted = (jobs.run_hourly_activity(spark, str(folder)) for folder in (sf0001, tmp_path))
    assert whole.count() == parted.count() > 0
    assert whole.exceptAll(parted).isEmpty()


def test_incremental_merge_does_not_depend_on_the_time_zone(spark, sf0001):
    root = scratch_folder(spark, "merge-test")
    log = spark.read.parquet(os.path.join(sf0001, "run_log.parquet"))
    middle = log.agg(F.percentile_approx(F.unix_micros("ingested_at"), 0.5)).first()[0]
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        jobs.tracker_incremental_merge(spark, sf0001, root, to_ts=F.timestamp_micros(F.lit(middle)))
        assert VersionedTable(spark, f"{root}/tracker_incremental/index").properties()["window_end_micros"] == middle
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    stepped = jobs.tracker_incremental_merge(spark, sf0001, root)
    whole = jobs.tracker_incremental_merge(spark, sf0001, scratch_folder(spark, "merge-test"))
    assert stepped.count() == whole.count()
    assert stepped.exceptAll(whole).isEmpty()


def test_stamping_keeps_text_of_documents_that_declare_another_encoding():
    stamped = xml.stamp('<?xml version="1.0" encoding="ISO-8859-1"?><metadata><title>café</title></metadata>', "2026-05-01")
    assert "café" in stamped and xml.revise_date(stamped) == "2026-05-01"


def test_sensitive_departments_withhold_the_administrators_role(spark, sf0001):
    wanted = jobs.wanted_grantees(spark, sf0001)
    schema = wanted.filter("grantee = 'db2_admin'").select("table_schema").first()[0]
    department = schema.removeprefix("viewer_")
    plain, kept = (jobs.reconcile_grants(spark, sf0001, sensitive=s) for s in ((), (department,)))
    ask = (F.col("table_schema") == schema) & (F.col("grantee") == "db2_admin") & F.col("action").startswith("GRANT")
    assert kept.filter(ask).count() == 0
    # Either a grant is no longer planned, or the role it has now is revoked.
    assert plain.exceptAll(kept).count() + kept.exceptAll(plain).count() > 0
