"""Stages of the corpus pipeline on small invented documents."""

from __future__ import annotations

import pytest

from snapgate.llm import mixing, stages
from snapgate.session import scratch_folder


@pytest.fixture
def small_splits(spark):
    """Many files, dealt out anew when they are read."""
    changed = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.files.maxPartitionBytes": "20k", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_token_ids_keep_their_place_in_the_mixture(spark, small_splits):
    # The small source runs out, and the long texts that are left make the last files the largest.
    docs = spark.range(400).selectExpr(
        "id AS doc_id", "if(id < 40, 'small', 'large') AS source", "array_join(transform(sequence(0, id), i -> hex(xxhash64(id, i))), ' ') AS text"
    )
    folder = scratch_folder(spark, "stages-test")
    stages.in_mixed_order(spark, docs, "").write.parquet(folder)
    encoded = stages.encode(spark, spark.read.parquet(folder), "")
    wanted = {r["doc_id"]: r["slot"] for r in mixing.mix(docs.select("doc_id", "source")).collect()}
    assert {r["doc_id"]: r["slot"] for r in encoded.select("doc_id", "slot").collect()} == wanted


def test_one_near_copy_stays_when_ids_are_repeated_or_null(spark):
    def text(name, last):
        return " ".join([*(f"{name}{i}" for i in range(100)), last])

    rows = [(i, text(f"{name}{i}", last)) for i in (7, None) for name in "ab" for last in ("x", "y", "z")]
    rows += [(3, text("c", "x")), (None, text("c", "y")), (4, text("c", "z")), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r["doc_id"], (r["text"] or "")[:2]) for r in stages.keep_one_of_each(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(7, "a7"), (7, "b7"), (None, "aN"), (None, "bN"), (3, "c0"), (5, ""), (6, "")], key=str)


def test_further_columns_keep_their_values_whatever_their_names(spark):
    names = ["_found", "_quality", "_host", "_rate", "_bad", "_id", "_key", "_n", "_slot", "_rank", "_start", "_part", "slot", "component"]
    words = " ".join(f"word{i}" for i in range(80))
    docs = spark.createDataFrame([(i, f"{words} end{i}", "en", "web") for i in range(3)], "doc_id long, text string, lang string, source string")
    docs = docs.selectExpr(*[f"concat('{name}', doc_id) AS `{name}`" for name in names], "*")
    for stage in (stages.keep_languages, stages.keep_quality, stages.keep_one_of_each, stages.in_mixed_order):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert rows and all(row[name] == f"{name}{row['doc_id']}" for row in rows for name in names)


def test_documents_stay_when_none_has_a_language_label(spark):
    docs = spark.createDataFrame([(1, "some text", None, "a"), (2, "12 !", None, "a"), (3, None, None, "a"), (4, "été", None, None)], "doc_id long, text string, lang string, source string")
    assert sorted(r["doc_id"] for r in stages.keep_languages(spark, docs, "").collect()) == [1, 4]
