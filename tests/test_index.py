"""Published tables in index order, against plain sorting of small invented rows."""

from __future__ import annotations

import random

from snapgate import jobs
from snapgate.plans import index
from snapgate.session import scratch_folder
from tests.small_database import columns_of, config, write_tables


def test_blocks_follow_the_index_fields(spark, tmp_path):
    rng = random.Random(1)
    values = {"label": ["b", "B", "é", "", None, "a b"], "amount": [2.0, 10.0, -0.0, 0.0, -3.5, None], "objectid": [9, 10, -1, None]}
    rows = [
        {"table_schema": "viewer_parks", "table_name": table, "row_version": i} | {name: rng.choice(pool) for name, pool in values.items()}
        for table in ("trees", "paths", "bare") for i in range(57)
    ]
    fields = {"trees": " label ,,objectid, label, no_such, feature_id", "paths": "amount", "bare": "unknown", "empty": "label"}
    tables = {
        "dataset_configs": [config(table, index_fields=text) for table, text in fields.items()],
        "table_listing": [{"table_schema": "viewer_parks", "table_name": table} for table in fields],
        "column_listing": [c for table in fields for c in columns_of("viewer_parks", table)],
    }
    (tmp_path / "shuffled").mkdir()
    folder = scratch_folder(spark, "indexed")
    found = jobs.index_published_tables(spark, write_tables(tmp_path, table_rows=rows, **tables), folder, block_rows=10).collect()
    shuffled = write_tables(tmp_path / "shuffled", table_rows=rng.sample(rows, len(rows)), **tables)
    assert sorted(found, key=str) == sorted(jobs.index_published_tables(spark, shuffled, block_rows=10).collect(), key=str)

    def order(value):
        return (value is None, value.encode() if isinstance(value, str) else value)

    for table, names in {"trees": ("label", "objectid"), "paths": ("amount",)}.items():
        keys = sorted(([r[n] for n in names] for r in rows if r["table_name"] == table), key=lambda key: [order(v) for v in key])
        blocks = sorted((r for r in found if r["table_name"] == table), key=lambda r: r["block"])
        assert [(r["block"], r["row_count"]) for r in blocks] == [(i + 1, min(10, 57 - 10 * i)) for i in range(6)]
        for block, start in zip(blocks, range(0, 57, 10)):
            for key, place in ((block["first_key"], start), (block["last_key"], min(start + 9, 56))):
                assert [None if v is None else float(v) if isinstance(w, float) else type(w)(v) for v, w in zip(key, keys[place])] == keys[place]
    assert {r["table_name"] for r in found} == {"trees", "paths"}

    for label in ("b", "", "nowhere"):
        wanted = sum(r["table_name"] == "trees" and r["label"] == label for r in rows)
        assert index.lookup(spark, folder, "parks", "trees", label).count() == wanted
    pair = [r for r in rows if r["table_name"] == "trees" and r["label"] == "b" and r["objectid"] == 10]
    assert index.lookup(spark, folder, "parks", "trees", "b", 10).count() == len(pair)
    assert spark.read.parquet(f"{folder}/rows").count() == 2 * 57
