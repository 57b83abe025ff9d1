"""Published tables brought up to date by changed rows: counts, rows and the change table."""

from __future__ import annotations

from collections import Counter

import pytest

from snapgate import jobs
from snapgate.plans.changes import ChangedTables, repeated
from snapgate.session import scratch_folder
from snapgate.sources.tables import SCHEMAS
from snapgate.sources.versioned import VersionedTable
from tests.small_database import columns_of, config, database, write_tables

VALUES = ["table_schema", "table_name", "objectid", "label", "amount"]


def row(schema: str, table: str, number: int | None, **values) -> dict:
    return {"table_schema": schema, "table_name": table, "objectid": number, "row_version": 7} | values


def bag(rows) -> Counter:
    return Counter(tuple(map(str, r)) for r in rows.select(*VALUES).collect())


@pytest.fixture
def tables() -> dict[str, list[dict]]:
    t = database()
    sources = {"repeats": (1, 1, 2), "nulls": (None, None, 5), "shared": (1, 2)}
    published = {"repeats": (1, 2, 3), "nulls": (None, 4, 4), "shared": (3, 4)}
    for table in sources:
        t["dataset_configs"].append(config(table))
        for schema, numbers in (("parks", sources[table]), ("viewer_parks", published[table])):
            t["table_listing"].append({"table_schema": schema, "table_name": table, "tableowner": schema})
            t["column_listing"] += columns_of(schema, table)
            t["table_rows"] += [row(schema, table, n) for n in numbers]
    # A second department publishes to the same table; the first one's rows count.
    t["dataset_configs"].append(config("shared", "zoo", override_viewer_account="parks"))
    t["table_listing"].append({"table_schema": "zoo", "table_name": "shared", "tableowner": "zoo"})
    t["column_listing"] += columns_of("zoo", "shared")
    t["table_rows"] += [row("zoo", "shared", n) for n in (8, 9)]
    return t


def test_only_changed_rows_are_written(spark, tmp_path, tables):
    folder, root = write_tables(tmp_path, **tables), scratch_folder(spark, "changes-test")
    base = jobs.Context(spark, folder).t.table_rows
    store = ChangedTables(spark, f"{root}/changed", base)
    before = bag(store.rows())
    done = {(r["account"], r["table_name"]): (r["inserted"], r["deleted"], r["kept"]) for r in jobs.publish_changes(spark, folder, root, "first").collect()}
    receipts = {(r["account"], r["table_name"]) for r in jobs.publish_snapshots(spark, folder).collect()}
    # Replacing a table that two datasets publish fails its count check; changes come from one of them.
    assert set(done) == receipts | {("parks", "shared")}
    assert done["parks", "repeats"] == (1, 1, 2) and done["parks", "nulls"] == (2, 2, 1) and done["parks", "shared"] == (2, 2, 0)
    assert done["parks", "same"] == (0, 0, 3) and done["parks", "first_load"] == (2, 0, 0)

    # The published tables hold their sources' rows; all others are as they were.
    after, source = bag(store.rows()), bag(base)
    for key in {k[:2] for k in before | after}:
        schema, table = key
        expected = Counter({("viewer_parks", *r[1:]): n for r, n in source.items() if r[:2] == ("parks", table)}) if schema == "viewer_parks" and ("parks", table) in done else before
        assert Counter({r: n for r, n in after.items() if r[:2] == key}) == Counter({r: n for r, n in expected.items() if r[:2] == key})
    changes = store.changes("first")
    inserted, deleted = bag(changes.filter("change = 'inserted'")), bag(changes.filter("change = 'deleted'"))
    assert before + inserted - deleted == after and deleted - before == Counter()
    assert {r["table_name"] for r in changes.collect()} == {t for (_, t), (i, d, _) in done.items() if i + d}

    # Again: nothing to do and nothing written.
    version = VersionedTable(spark, f"{root}/changed/committed").current_version()
    again = {(r["account"], r["table_name"]): (r["inserted"], r["deleted"], r["kept"]) for r in jobs.publish_changes(spark, folder, root, "second").collect()}
    assert again == {key: (0, 0, i + k) for key, (i, _, k) in done.items()}
    assert VersionedTable(spark, f"{root}/changed/committed").current_version() == version


def test_change_sets_add_up(spark):
    """A row that was deleted comes back, and one that was added goes again."""
    table_rows = spark.createDataFrame([], SCHEMAS["table_rows"])

    def rows(*numbers: int, schema: str = "parks"):
        return spark.createDataFrame([(schema, "trees", n) for n in numbers], "table_schema string, table_name string, objectid long").join(
            table_rows.drop("objectid"), ["table_schema", "table_name"], "left"
        )

    store = ChangedTables(spark, scratch_folder(spark, "change-sets"), rows(1, 1, 2, schema="viewer_parks"))
    datasets = spark.createDataFrame([("parks", "trees", "viewer_parks")], "account string, table_name string, viewer_schema string")
    for numbers, counts in (((1, 3), (1, 2, 1)), ((1, 1, 1, 2), (3, 1, 1)), ((), (0, 4, 0)), ((), (0, 0, 0)), ((2, 2), (2, 0, 0))):
        assert [tuple(r)[3:] for r in store.update(datasets, rows(*numbers), "run", 1).collect()] == [counts]
        assert sorted(r["objectid"] for r in store.rows().collect()) == list(numbers)


def test_repeating_rows(spark):
    copies = [0, 1, 9_999, 10_000, 10_001, 30_000]
    rows = spark.createDataFrame([(n, n) for n in copies], "name long, n long")
    assert {r["name"]: r["count"] for r in repeated(rows, "n").groupBy("name").count().collect()} == {n: n for n in copies if n}
