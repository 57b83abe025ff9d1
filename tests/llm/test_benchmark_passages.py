"""Benchmark passages in documents against a plain search on small invented rows."""

from __future__ import annotations

import random
import re

import pandas as pd

from snapgate.llm import decontamination


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(text, items, window):
    """(number of words, words hit, ids of items found) by comparing every window."""
    words, hit, names = _words(text), set(), set()
    for name, item in items:
        item = _words(item)
        size = min(len(item), window)
        for i in range(len(item) - size + 1 if size else 0):
            for j in range(len(words) - size + 1):
                if words[j : j + size] == item[i : i + size]:
                    hit.update(range(j, j + size))
                    names.add(str(name))
    return len(words), len(hit), names


def _tables():
    rng = random.Random(4)
    vocabulary = ["a", "b", "été", "D9", "x"]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(n))

    items = [(i, text(n)) for i, n in enumerate([3, 4, 9, 12, 30, 30])] + [(6, None), (7, " -- "), (8, "only here")]
    docs = [None, "", "?!", "only", text(400), *[text(n) for n in range(0, 60, 4)]]
    docs += ["new " + items[4][1].upper().replace("É", "é") + " end", items[3][1] * 2, items[5][1][10:], items[0][1]]
    return items, list(enumerate(docs))


def test_passages_equal_plain_search(spark):
    items, docs = _tables()
    documents = spark.createDataFrame(docs, "doc_id long, text string").repartition(2)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for window in (4, 10):
        for row in decontamination.find_passages(documents, benchmark, window).collect():
            text = dict(docs)[row["doc_id"]]
            assert (row["n_words"], row["n_hit"], {m["item_id"] for m in row["matches"]}) == _plain(text, items, window)
            words = _words(text)
            for m in row["matches"]:
                item = _words(dict(items)[int(m["item_id"])])
                a, b, n = m["start"], m["item_start"], m["n_words"]
                assert words[a : a + n] == item[b : b + n] and n >= min(window, len(item))
                # As long as it can be, on both sides.
                assert a == 0 or b == 0 or words[a - 1] != item[b - 1]
                assert a + n == len(words) or b + n == len(item) or words[a + n] != item[b + n]


def test_shards_and_blocks_do_not_change_the_result(spark, monkeypatch):
    items, docs = _tables()
    index = decontamination.BenchmarkIndex(items, 4)
    texts = pd.Series([text for _, text in docs])
    whole = decontamination._search(texts, index)
    monkeypatch.setattr(decontamination, "SHARD", 50)
    monkeypatch.setattr(decontamination, "PIECE", 7)
    assert whole.equals(decontamination._search(texts, index))

    documents = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    one = {r["doc_id"]: r for r in decontamination.find_passages(documents, benchmark, 4).collect()}
    monkeypatch.setattr(decontamination, "BLOCK", 60)
    for row in decontamination.find_passages(documents, benchmark, 4).collect():
        assert (row["n_hit"], len(row["matches"])) == (one[row["doc_id"]]["n_hit"], len(one[row["doc_id"]]["matches"]))


def test_clean_documents_stay_as_they_are(spark):
    docs = spark.createDataFrame(
        [(1, "the answer is forty two", 5, "x"), (2, "something else", 6, "y"), (3, None, 7, None)],
        "doc_id long, text string, n_words int, matches string",
    )
    benchmark = spark.createDataFrame([(1, "Answer: is forty"), (1, "Answer: is forty")], "item_id long, text string")
    kept = decontamination.without_passages(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(2, "something else", 6, "y"), (3, None, 7, None)]
    assert decontamination.without_passages(docs, benchmark.limit(0)).count() == 3
    assert decontamination.without_passages(docs.limit(0), benchmark).count() == 0
