"""Tables kept current batch by batch, from files that arrive late, twice or after a restart."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from snapgate import jobs
from snapgate.operators import tracker
from snapgate.session import scratch_folder
from snapgate.sources.keyed import KeyedTable
from snapgate.sources.tables import SCHEMAS, Tables
from tests.small_database import at, config, write_tables


def _run(table: str, day: int, hour: int = 12, run: int | None = None, owner: str = "parks", **fields) -> dict:
    plain = {
        "dag_run_id": f"run {run or day}", "try_number": 1, "table_owner": owner, "table_name": table,
        "tables_different": True, "xmin_num": day, "row_count": 10 * day, "recorded": at(day, hour), "ingested_at": at(day, hour),
    }
    return plain | fields


# Files in order of arrival; the second brings a repeat, a late run and a later fact of a run already seen.
FILES = [
    [_run("trees", 1), _run("trees", 1, 15, run=2), _run("paths", 3, owner="PARKS")],
    [_run("trees", 1), _run("trees", 1, 9, run=9), _run("paths", 3, 20, run=3), _run("retired", 4)],
    [_run("trees", 5, tables_different=False), _run("paths", 6, xmin_num=None)],
]
TRACKER = [
    {"table_owner": "parks", "table_name": "trees", "xmin_num": 0, "row_count": 1, "recorded": at(1, 1), "status": "finished"},
    {"table_owner": "parks", "table_name": "ponds", "xmin_num": 7, "row_count": 7, "recorded": at(30), "status": None},
]


def _add_file(folder, number: int) -> None:
    rows = pa.Table.from_pylist(FILES[number], schema=to_arrow_schema(SCHEMAS["run_log"]))
    pq.write_table(rows, folder / "run_log.parquet" / f"{number}.parquet")


@pytest.fixture
def folder(tmp_path):
    """The tables with the run log as a folder that files arrive in."""
    configs = [config("trees", upload_to_ago=True), config("paths"), config("ponds")]
    items = [{"id": "p1", "service_name": "TREES", "type": "Feature Service", "title": "x", "search_rank": 1}]
    catalog = [{"id": "c1", "source_path": "gisdb.parks.trees"}]
    write_tables(tmp_path, dataset_configs=configs, xmin_tracker=TRACKER, portal_items=items, metadata_catalog=catalog)
    (tmp_path / "run_log.parquet").unlink()
    (tmp_path / "run_log.parquet").mkdir()
    return tmp_path


def _rows(df) -> list:
    return sorted(map(tuple, df.collect()), key=repr)


STREAMS = {
    "tracker": (jobs.run_log_stream_tracker, jobs.tracker_upsert),
    "sessions": (jobs.stream_run_sessions, jobs.run_sessions),
    "outbox": (jobs.stream_freshness_outbox, jobs.freshness_updates),
}


@pytest.mark.parametrize("name", STREAMS)
def test_streams_equal_their_batch_jobs_after_every_file(spark, folder, name):
    stream, batch = STREAMS[name]
    root = scratch_folder(spark, f"stream-{name}")
    for number in range(len(FILES)):
        _add_file(folder, number)
        assert _rows(stream(spark, str(folder), root)) == _rows(batch(spark, str(folder)))
    # A restart without new files changes nothing.
    assert _rows(stream(spark, str(folder), root)) == _rows(batch(spark, str(folder)))


def test_hourly_activity_counts_late_runs_once(spark, folder):
    root = scratch_folder(spark, "stream-hourly")
    for number in range(len(FILES)):
        _add_file(folder, number)
        found = _rows(jobs.run_hourly_activity(spark, str(folder), root))
    hours = {(1, 9): (1, 1), (1, 12): (1, 1), (1, 15): (1, 1), (3, 12): (1, 1), (3, 20): (1, 1), (4, 12): (1, 1), (5, 12): (1, 0), (6, 12): (1, 1)}
    assert found == sorted(((at(*when).replace(tzinfo=None), "parks", *n) for when, n in hours.items()), key=repr)


def test_stamps_take_the_greatest_recorded_of_a_run(spark, folder):
    for number in range(len(FILES)):
        _add_file(folder, number)
    found = jobs.freshness_updates(spark, str(folder))
    stamps = {(r["table_name"], r["dag_run_id"], r["destination"]): (r["record_id"], r["result"], r["local_time"]) for r in found.collect()}
    assert stamps["paths", "run 3", "catalog"] == (None, "NOT_FOUND", "2026-05-03T16:00:00Z")
    assert stamps["trees", "run 1", "catalog"] == ("c1", "MATCHED", "2026-05-01T08:00:00Z")
    assert stamps["trees", "run 1", "portal"] == ("p1", "MATCHED", "2026-05-01T08:00:00")
    assert len(stamps) == found.count() == 3 * 2 + 1


def test_a_small_batch_writes_one_bucket_of_the_tracker(spark, folder):
    _add_file(folder, 0)
    t = Tables(spark, str(folder))
    many = spark.range(500).selectExpr("'parks' AS table_owner", "concat('t', id) AS table_name", "id AS xmin_num", "'finished' AS status", "id AS row_count", "timestamp'2026-04-01' AS recorded", "timestamp'2026-04-01' AS data_last_updated")
    table = tracker.tracker_table(spark, scratch_folder(spark, "buckets"), many.unionByName(t.xmin_tracker))
    before, one = table.bucket_paths(), t.run_log.filter("table_name = 'trees'")
    assert tracker.upsert_buckets(table, one) == 1
    after = table.bucket_paths()
    assert len(before) > 50 and len(before.items() - after.items()) == 1
    assert _rows(table.read()) == _rows(tracker.tracker_upsert(many.unionByName(t.xmin_tracker), one))
    # Replays, and runs older than the stored one, write nothing.
    assert tracker.upsert_buckets(table, one) == tracker.upsert_buckets(table, one.limit(0)) == 0
    assert table.bucket_paths() == after


def test_keyed_rows_can_be_dropped_and_added_again(spark):
    rows = spark.createDataFrame([(i, None if i % 3 else f"v{i}") for i in range(40)], "k int, v string")
    table = KeyedTable(spark, scratch_folder(spark, "keyed"), ["k"], rows.schema, buckets=4)
    assert table.read().count() == 0 and table.rows_like(rows).count() == 0
    assert table.update(rows, lambda old: old.unionByName(rows)) == 4
    assert table.update(rows, lambda old: old.filter("k < 0")) == 4
    assert table.read().count() == 0 and table.bucket_paths() == {}
    table.update(rows, lambda old: old.unionByName(rows))
    assert _rows(table.read()) == _rows(rows) and table.rows_like(rows.filter("k = 5")).count() == 1
    assert KeyedTable(spark, table.path, ["k"], rows.schema, buckets=9).buckets == 4
