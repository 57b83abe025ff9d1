"""Missed runs against a minute-by-minute search, and registered fields against values written by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snapgate import jobs
from snapgate.functions.schedule import parse_schedule
from tests.small_database import at, columns_of, config, registered, write_tables

# Each schedule's matching times, written by hand.
SCHEDULES = {
    "daily": ("0 6 * * *", lambda t: (t.hour, t.minute) == (6, 0)),
    "often": ("5,50-52 */9 * * *", lambda t: t.hour % 9 == 0 and t.minute in (5, 50, 51, 52)),
    "weekly": (" @weekly ", lambda t: t.isoweekday() == 7 and (t.hour, t.minute) == (0, 0)),
    "either": ("30 2 3 * Mon-wed,7", lambda t: (t.hour, t.minute) == (2, 30) and (t.day == 3 or t.isoweekday() in (1, 2, 3, 7))),
    "monthly": ("0 0 1 jun,may *", lambda t: t.month in (5, 6) and t.day == 1 and (t.hour, t.minute) == (0, 0)),
    "idle": ("0 */12 * * *", lambda t: t.hour % 12 == 0 and t.minute == 0),
    "never": ("0 0 31 2 *", lambda t: False),
    "unset": (None, lambda t: False),
    "wrong": ("61 * * * *", lambda t: False),
}


def gaps_by_search(matches, runs, start, end) -> set:
    minute = dt.timedelta(minutes=1)
    first = start.replace(second=0, microsecond=0)
    times = [t for i in range(int((end - first) / minute) + 1) if start <= (t := first + i * minute) <= end and matches(t)]
    found, open_since, missed = set(), None, 0
    for slot, (a, b) in enumerate(zip(times, times[1:])):
        if not any(a <= r < b for r in runs):
            open_since, missed = open_since or a, missed + 1
        elif open_since:
            found.add((open_since, a, missed))
            open_since, missed = None, 0
    return found | ({(open_since, times[-1], missed)} if open_since else set())


@pytest.fixture(scope="module")
def runs():
    minute = dt.timedelta(minutes=1)
    busy = {name: [at(1, 7) + i * 1777 * minute + dt.timedelta(seconds=i) for i in range(28)] for name in SCHEDULES if name != "idle"}
    busy["daily"] = [at(1, 7), at(4, 7), at(5, 6), at(9, 6) - dt.timedelta(microseconds=1)]
    return busy


@pytest.mark.parametrize("period", [(None, None), (at(2, 6), at(20, 6)), (at(3, 2) + dt.timedelta(minutes=31), at(40 - 9, 0)), (at(6, 1), at(6, 2)), (at(9), at(8))])
def test_missed_runs_are_those_that_a_search_finds(spark, tmp_path, runs, period):
    folder = write_tables(
        tmp_path,
        dataset_configs=[config(name, schedule_interval=text) for name, (text, _) in SCHEDULES.items()] + [config("off", status="disabled", schedule_interval="@daily")],
        run_log=[{"table_owner": "Parks", "table_name": name.upper(), "dag_run_id": str(t), "try_number": 1, "recorded": t, "ingested_at": t} for name, ts in runs.items() for t in ts],
    )
    every = [t for ts in runs.values() for t in ts]
    start, end = period[0] or min(every), period[1] or max(every)
    found = {
        (r["table_name"], r["start"], r["end"], r["missed"])
        for r in jobs.missed_runs(spark, folder, *period).selectExpr("*", "unix_seconds(gap_start) AS start", "unix_seconds(gap_end) AS end").collect()
    }
    wanted = {(name, int(a.timestamp()), int(b.timestamp()), n) for name, (_, matches) in SCHEDULES.items() for a, b, n in gaps_by_search(matches, runs.get(name, []), start, end)}
    assert found == wanted


def test_no_runs_and_no_period_give_no_gaps(spark, tmp_path):
    assert jobs.missed_runs(spark, write_tables(tmp_path, dataset_configs=[config("trees", schedule_interval="@daily")])).collect() == []


def test_what_is_no_schedule(spark):
    texts = ["", "@reboot", "* * * *", "* * * * * *", "*/0 * * * *", "5-1 * * * *", "* 24 * * *", "* * 0 * *", "* * * 13 *", "* * * * 8", "1,,2 * * * *", "monday"]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    assert frame.select(parse_schedule(F.col("text")).alias("s")).filter("s IS NOT NULL").collect() == []


def definition(*names: str) -> str:
    fields = "".join(f"<GPFieldInfoEx xsi:type='t:F'><Alias><Name>no</Name></Alias>{n}<Name>second</Name></GPFieldInfoEx>" for n in names)
    return f"<DETableInfo xsi:type='t:D'><Name>gisdb.parks.x</Name><Fields>{fields}</Fields></DETableInfo>"


def test_columns_that_changed_after_registration(spark, tmp_path):
    definitions = {
        "trees": definition("<Name> OBJECTID\n</Name>", "<Name>label</Name>", "<Name>a&amp;b</Name>", "<Name>Label</Name>"),
        "same": definition("<Name>amount</Name>", "<Name>label</Name>", "<Name>objectid</Name>"),
        "broken": definition("<Name>gone</Name>") + "<",
        "plain": "<DETableInfo/>",
        "unlisted": definition("<Name>gone</Name>"),
    }
    tables = {"sde_registry": [], "gdb_items": []}
    for number, (name, text) in enumerate(definitions.items()):
        for table, rows in registered(name, number=number).items():
            tables[table] += [row | ({"definition": text} if table == "gdb_items" else {}) for row in rows]
    # Of several items with one name the first counts.
    tables["gdb_items"].append({"objectid": 99, "name": "GISDB.parks.same", "definition": definition("<Name>gone</Name>")})
    folder = write_tables(
        tmp_path,
        dataset_configs=[config(name) for name in definitions],
        column_listing=[c for name in definitions if name != "unlisted" for c in columns_of("parks", name)],
        **tables,
    )
    found = {tuple(r) for r in jobs.registered_fields_audit(spark, folder).collect()}
    assert found == {("parks", "trees", "amount", "NOT_REGISTERED"), ("parks", "trees", "a&b", "COLUMN_GONE")}
