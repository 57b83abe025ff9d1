"""Rows dated by the run that first saw them, and privilege levels, against values written by hand."""

from __future__ import annotations

import pytest

from snapgate import jobs
from tests.small_database import at, config, write_tables


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    versions = {"trees": (5, 15, 20, 20, 40), "paths": (1, 2), "gone": (1,)}
    marks = [("trees", "r1", 10, 1), ("trees", "r2", 30, 2), ("TREES", "r3", 20, 3), ("trees", "r0", None, 1), ("trees", "r2", 25, 4), ("ponds", "r1", 9, 1)]
    grants = [("trees", "db2_admin", "SELECT"), ("trees", "db2_admin", "UPDATE"), ("trees", "viewer", "SELECT"), ("trees", "viewer", "DELETE"), ("trees", "stranger", "INSERT")]
    grants += [("trees", "viewer_parks", p) for p in ("SELECT", "INSERT", "UPDATE", "DELETE", "TRUNCATE", "REFERENCES", "TRIGGER")] + [("trees", "postgres", "SELECT"), ("paths", "old_role", "SELECT")]
    return write_tables(
        tmp_path_factory.mktemp("loads"),
        dataset_configs=[config(t) for t in ("trees", "paths", "gone")],
        table_listing=[{"table_schema": s, "table_name": t} for s, t in (("parks", "trees"), ("parks", "paths"), ("viewer_parks", "trees"))],
        table_rows=[{"table_schema": "parks", "table_name": t, "row_version": v} for t, vs in versions.items() for v in vs],
        run_log=[
            {"table_owner": "Parks", "table_name": t, "dag_run_id": r, "try_number": 1, "xmin_num": m, "recorded": at(d), "ingested_at": at(d)} for t, r, m, d in marks
        ],
        role_grants=[{"table_schema": "viewer_parks", "table_name": t, "grantee": g, "privilege_type": p} for t, g, p in grants],
    )


def test_rows_belong_to_the_first_run_that_saw_them(spark, folder):
    found = {(r["table_name"], r["dag_run_id"], r["seen_at"] and r["seen_at"].day): r["row_count"] for r in jobs.rows_by_run(spark, folder).collect()}
    # r2 counts with its latest time, so r3 comes before it and takes the rows up to 20.
    assert found == {("trees", "r1", 1): 1, ("trees", "r3", 3): 3, ("trees", None, None): 1, ("paths", None, None): 2}


def test_grantees_at_the_wrong_level(spark, folder):
    found = {(r["grantee"], r["wanted"], tuple(r["current"])) for r in jobs.privilege_level_drift(spark, folder).collect()}
    assert found == {("db2_admin", "SELECT", ("SELECT", "UPDATE")), ("viewer", "ALL", ("DELETE", "SELECT"))}


def test_access_by_role(spark, folder):
    found = {r["grantee"]: (r["current_tables"], r["wanted_tables"]) for r in jobs.grantee_access_summary(spark, folder).collect()}
    assert found["db2_admin"] == found["viewer"] == found["viewer_parks"] == (1, 1) and found["public"] == found["parks_read"] == (0, 1)
    assert not {"postgres", "stranger", "old_role"} & found.keys()
