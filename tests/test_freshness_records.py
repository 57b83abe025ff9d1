"""Catalog and portal lookups and the stamping of metadata documents, against values written by hand."""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pytest

from snapgate import jobs
from snapgate.functions import xml
from tests.small_database import at, config, write_tables

DATE = "2026-05-01T08:00:00"
FULL = "<m><dataIdInfo><idCitation><date><reviseDate>{}</reviseDate></date></idCitation></dataIdInfo></m>"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    names = ("trees", "paths", "ponds", "lawns", "walls")
    configs = [config(name, upload_to_ago=name != "walls") for name in names] + [
        config("gates", "viewer_art", upload_to_ago=True, ago_alternate_upload_name="Big Gates"),
        config("doors", "art", override_viewer_account="crafts"),
    ]
    catalog = [
        {"id": "c2", "source_path": "parks.trees"}, {"id": "c9", "source_path": "GISDB.Parks.Trees"}, {"id": "c3", "source_path": "gisdb.parks.trees"},
        {"id": "c4", "source_path": " parks.paths"}, {"id": "c5", "source_path": "viewer_parks.ponds"}, {"id": "c6", "source_path": None},
        {"id": "c7", "source_path": "art.gates"}, {"id": "c8", "source_path": "viewer_crafts.doors"},
    ]
    feature = {"type": "Feature Service", "owner": "x"}
    items = [
        {"id": "i2", "service_name": "Trees", "title": "a", "search_rank": 1, "type": "CSV", "metadata_xml": FULL.format("2026-05-01T08:00:00")},
        {"id": "i1", "service_name": "TREES", "title": "a", "search_rank": 9, "type": "CSV", "metadata_xml": FULL.format(DATE)},
        feature | {"id": "i3", "title": "City paths", "search_rank": 1, "metadata_xml": "<m/>"},
        feature | {"id": "i4", "title": "ponds old", "search_rank": 9}, feature | {"id": "i5", "title": "Ponds", "search_rank": 2},
        feature | {"id": "i6", "title": "PONDS", "search_rank": 3},
        feature | {"id": "i7", "title": "lawns north", "search_rank": 1}, feature | {"id": "i8", "title": "lawns south", "search_rank": 2},
        feature | {"id": "i9", "title": "big gates", "search_rank": 1, "metadata_xml": FULL.format("2020")}, {"id": "i0", "title": "walls", "type": "Web Map", "search_rank": 1},
    ]
    tracker = [{"table_owner": "parks", "table_name": n, "recorded": at(2), "data_last_updated": at(1)} for n in ("trees", "paths")]
    runs = [
        {"dag_run_id": f"r{i}", "try_number": 1, "table_owner": "parks", "table_name": "trees", "tables_different": True, "xmin_num": i, "row_count": i, "recorded": at(i), "ingested_at": at(i)}
        for i in (3, 4)
    ]
    return write_tables(
        tmp_path_factory.mktemp("records"), dataset_configs=configs, metadata_catalog=catalog, portal_items=items, xmin_tracker=tracker, run_log=runs
    )


def test_catalog_records(spark, folder):
    found = {r["table_name"]: (r["catalog_id"], r["alias_rank"]) for r in jobs.catalog_match(spark, folder).collect()}
    assert found == {
        "trees": ("c3", 1), "paths": (None, None), "ponds": ("c5", 3), "lawns": (None, None), "walls": (None, None), "gates": ("c7", 3), "doors": ("c8", 6),
    }


def test_portal_items(spark, folder):
    found = {r["table_name"]: (r["search_name"], r["item_id"], r["result"]) for r in jobs.portal_item_match(spark, folder).collect()}
    assert found == {
        "trees": ("trees", "i1", "SERVICE"), "paths": ("paths", "i3", "TITLE"), "ponds": ("ponds", "i6", "TITLE"),
        "lawns": ("lawns", None, "AMBIGUOUS"), "gates": ("Big Gates", "i9", "TITLE"),
    }


def test_revise_dates_against_the_tracker(spark, folder):
    found = {r["table_name"]: tuple(r)[3:] for r in jobs.portal_revise_date_audit(spark, folder).collect()}
    assert found == {"trees": (DATE, DATE, True), "paths": (None, DATE, False), "ponds": (None, None, False), "gates": ("2020", None, False)}


def test_recording_runs_writes_tracker_outbox_and_documents(spark, folder, tmp_path):
    tracker = {r["table_name"]: (r["xmin_num"], r["data_last_updated"].day) for r in jobs.record_run_facts(spark, folder, str(tmp_path)).collect()}
    assert tracker == {"trees": (4, 4), "paths": (None, 1)}
    outbox = jobs.VersionedTable(spark, f"{tmp_path}/outbox").read()
    assert {(r["dag_run_id"], r["destination"], r["record_id"]) for r in outbox.collect()} == {(r, d, i) for r in ("r3", "r4") for d, i in (("catalog", "c3"), ("portal", "i1"))}
    stamped = jobs.VersionedTable(spark, f"{tmp_path}/stamped_metadata").read().collect()
    assert [(r["id"], r["revise_date"]) for r in stamped] == [("i1", "2026-05-04T08:00:00")]


WHOLE = """<?xml version="1.0" encoding="UTF-8"?>
<!DOCTYPE metadata SYSTEM "m.dtd"><!-- made for this test -->
<gmd:metadata xmlns:gmd="urn:a"  xmlns:xsi='urn:b' xsi:type="gmd:T">
  <other><dataIdInfo/></other><dataIdInfo a = "1>2"><idCitation>
    <date><createDate/>{}<x>&lt;é</x></date><date><reviseDate>not this</reviseDate></date></idCitation></dataIdInfo>
  <dataIdInfo><idCitation/></dataIdInfo><![CDATA[ & ]]>
</gmd:metadata><?end?>"""


@pytest.mark.parametrize("old", ["<reviseDate>2020-01-01</reviseDate>", "<reviseDate b='&amp;'><![CDATA[x]]>&amp;y</reviseDate>"])
def test_only_the_date_is_replaced(old):
    new = old[: old.index(">") + 1] + "a &amp; b" + "</reviseDate>"
    assert xml.stamp(WHOLE.format(old), "a & b") == WHOLE.format(new)
    assert xml.revise_date(WHOLE.format(new)) == "a & b"


def test_missing_elements_become_last_children():
    empty = WHOLE.format("<reviseDate />")
    assert xml.stamp(empty, DATE) == WHOLE.format(f"<reviseDate >{DATE}</reviseDate>")
    assert xml.stamp(WHOLE.format(""), DATE) == WHOLE.format("").replace("</x></date>", f"</x><reviseDate>{DATE}</reviseDate></date>")
    for document in ("<m/>", "<m></m>", "<m><dataIdInfo/></m>", "<m><dataIdInfo><idCitation>t</idCitation></dataIdInfo></m>", "<m><reviseDate>1</reviseDate></m>"):
        stamped = xml.stamp(document, DATE)
        assert ET.fromstring(stamped.encode()).find("/".join(["."] + list(xml.REVISE_PATH))).text == DATE
        assert xml.revise_date(stamped) == DATE and xml.stamp(stamped, DATE) == stamped
        assert xml.revise_date(document) is None


def test_malformed_documents():
    assert [xml.stamp(d, DATE) for d in (None, "", "text", "<m>", "<m/><m/>")] == [None] * 5
    assert xml.revise_date("<m>") is None
