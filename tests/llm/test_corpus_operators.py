"""Joins, mixing, sharding and archives against brute force on small invented rows."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapgate.llm import graph, mixing, ordering, sharding, shingle_join, vectors, warc
from snapgate.session import scratch_folder


def _least_reached(ids, linked):
    """The smallest id that links reach from each position."""
    reached = list(range(len(ids)))
    for a, b in linked:
        old, new = reached[b], reached[a]
        reached = [new if r == old else r for r in reached]
    return [min(ids[j] for j in range(len(ids)) if reached[j] == reached[i]) for i in range(len(ids))]


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(20)] + [(101, 100), (7, 7), (None, 3)]
    roots = graph.components(spark.createDataFrame(links, "a long, b long")).collect()
    groups = {}
    for row in roots:
        groups.setdefault(row["root"], set()).add(row["node"])
    assert sorted(map(sorted, groups.values())) == [list(range(31)), list(range(100, 120))]
    assert all(root in group for root, group in groups.items())


def test_ranks_and_totals_follow_the_order(spark):
    rows = spark.createDataFrame([(i % 3, i, 2 * i) for i in range(50)], "a long, b long, v long")
    ranked = ordering.with_rank(rows, ["a", "b"], "rank").orderBy("a", "b").collect()
    assert [r["rank"] for r in ranked] == list(range(50))
    summed = ordering.with_total_before(rows, ["a", "b"], "v", "before").orderBy("a", "b").collect()
    assert [r["before"] for r in summed] == [0, *itertools.accumulate(r["v"] for r in summed[:-1])]
    assert ordering.with_rank(rows.limit(0), ["a"], "rank").count() == 0


def test_near_duplicates_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in rng.integers(0, 400, 120)]
    texts = [None, "", "a b", "A  b", "a b c", " ".join(base), " ".join(base).upper()]
    for edits in (1, 2, 3, 4, 5, 6, 8) * 6:  # near copies around the threshold
        copy = list(base)
        for place in rng.integers(0, 120, edits):
            copy[place] = f"new{rng.integers(1000)}"
        texts.append(" ".join(copy))
    ids = list(rng.permutation(len(texts)).tolist())
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    pairs = itertools.combinations(range(len(texts)), 2)
    linked = [(i, j) for i, j in pairs if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.near_duplicates(docs).collect()}
    wanted = _least_reached(ids, linked)
    assert found == {ids[i]: (len(sets[i]), wanted[i]) for i in range(len(ids))}


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    points = np.concatenate([c + rng.normal(size=(15, 8)) * rng.choice([0.05, 0.25]) for c in centres])
    points = np.concatenate((points, points[:3]))
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    wanted = _least_reached(list(range(len(points))), np.argwhere(np.triu(near)).tolist())
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate([*points.tolist(), *odd])]
    found = {r["vec_id"]: r for r in vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [found[i]["n_links"] for i in range(len(points))] == near.sum(axis=1).tolist()
    assert [found[i]["component_id"] for i in range(len(points))] == wanted
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(len(points), len(rows)))


def test_mixture_stays_within_one_document_of_its_weights(spark):
    sizes = {"a": 300, "b": 90, "c": 30, None: 5}
    docs = spark.createDataFrame([(i, s) for s, n in sizes.items() for i in range(n)], "doc_id long, source string")
    weights = {"a": 0.6, "b": 0.3, "c": 0.08, None: 0.02}
    mixed = mixing.mix(docs, weights=weights, cycle=100).orderBy("slot").collect()
    assert [r["slot"] for r in mixed] == list(range(425))
    given = dict.fromkeys(sizes, 0)
    for slot, row in enumerate(mixed[:200], 1):  # the cycles before the first source runs out
        given[row["source"]] += 1
        assert all(abs(given[s] - w * slot) < 1 for s, w in weights.items())
    assert mixing.mix(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        mixing.mix(docs, weights={"a": 1.0})


def test_mixture_does_not_drift_from_weights_that_no_cycle_holds(spark):
    docs = spark.range(30_000).selectExpr("id AS doc_id", "if(id < 10000, 'a', 'b') AS source")
    mixed = mixing.mix(docs, weights={"a": 1, "b": 2}).orderBy("slot").collect()
    assert [r["slot"] for r in mixed] == list(range(30_000))
    given = itertools.accumulate(r["source"] == "a" for r in mixed)
    assert all(abs(n - slot / 3) < 1 for slot, n in enumerate(given, 1))


def test_any_number_of_sources_is_mixed(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "if(id < 2000, 'large', concat('host', id % 1000)) AS source")
    weights = {"large": 1000.0} | {f"host{i}": 1.0 for i in range(1000)}
    mixed = mixing.mix(docs, weights=weights).orderBy("slot").collect()
    assert [r["slot"] for r in mixed] == list(range(4000))
    given = itertools.accumulate(r["source"] == "large" for r in mixed)
    assert all(abs(n - slot / 2) < 1 for slot, n in enumerate(given, 1))
    halves = [{r["source"] for r in mixed[start : start + 2000]} for start in (0, 2000)]
    assert all(len(half) == 1001 for half in halves)


def test_hilbert_curve_visits_neighbours(spark):
    cells = spark.range(8**3).selectExpr("int(id % 8) AS x", "int(id div 8 % 8) AS y", "int(id div 64) AS z")
    path = [(r["x"], r["y"], r["z"]) for r in cells.orderBy(sharding.hilbert_index(["x", "y", "z"], 3)).collect()]
    assert all(sum(abs(p - q) for p, q in zip(a, b)) == 1 for a, b in zip(path, path[1:]))


def test_shards_differ_by_one_row_at_most(spark):
    rows = [(i, None if i % 7 == 0 else "hot", i % 5) for i in range(101)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, size long")
    found = sharding.shard_by_curve(docs, ["lang", "size"], ["doc_id"], 8)
    counts = found.groupBy("shard").agg(F.count("*").alias("n"), F.min("slot").alias("low"), F.max("slot").alias("high")).collect()
    assert len(counts) == 8 and {r["n"] for r in counts} == {12, 13}
    assert all(r["low"] == 0 and r["high"] == r["n"] - 1 for r in counts)
    assert sharding.shard_by_curve(docs.limit(0), ["lang", "size"], ["doc_id"], 8).count() == 0


def test_strings_with_a_common_start_are_told_apart_by_shards(spark):
    docs = spark.range(160).selectExpr("id AS doc_id", "concat('https://host', id % 8) AS source")
    found = sharding.shard_by_curve(docs, ["source"], ["doc_id"], 8)
    assert [r["n"] for r in found.groupBy("shard").agg(F.count_distinct("source").alias("n")).collect()] == [1] * 8


def test_archives_round_trip_with_revisits(spark):
    rows = [(1, "http://x/1", b"same"), (5, "http://x/\r\n5", b"same"), (3, None, None), (None, "u", b"other\r\n\r\nlines")]
    pages = warc.with_revisits(spark.createDataFrame(rows, "page_id long, uri string, payload binary"))
    records = pages.selectExpr("cast(page_id AS string) AS record_id", "uri", "cast(refers_to AS string) AS refers_to", "payload")
    archives = warc.write_archives(records, scratch_folder(spark, "warc-test"), archive_bytes=300)
    found = {r["record_id"]: r for r in warc.read_archives(archives).collect()}
    assert set(found) == {"1", "5", "3", ""}
    assert (found["1"]["record_type"], found["1"]["refers_to"], found["1"]["payload_bytes"]) == ("revisit", "5", 4)
    assert found["1"]["payload_digest"] == warc.payload_digest(b"same")
    assert bytes(found[""]["payload"]) == b"other\r\n\r\nlines" and found[""]["digest_ok"]
    assert found["3"]["payload_bytes"] == 0 and found["3"]["uri"] is None


def test_a_cut_archive_is_an_error():
    import io

    data = warc.format_record("1", None, b"x" * 1000, None)
    assert len(list(warc.members(io.BytesIO(data + data)))) == 2
    with pytest.raises(ValueError):
        list(warc.members(io.BytesIO(data[:-20])))
