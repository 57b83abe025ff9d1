"""Language, quality, tokenizer and transcript operators against plain Python on small invented rows."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snapgate.llm import bpe, language, quality, shingle_join, token_store, transcripts

TOKENIZERS = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")

# Invented texts: empty, null, without spaces, mixed scripts, long, repeated lines.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "it's   they'll  'sx\n\n 12ab  !!",
    "漢字かな交じり文" * 700,
    "x" * 9000,
    "'" * 3000 + "s" * 3000,
    "     words " * 1500,
    "naïve café 123,456 " * 900,
    "one line of words here\n" * 30,
    "<|endoftext|> stays text",
]


@pytest.fixture(scope="module")
def codec():
    with open(RANKS, "rb") as file:
        return bpe.ByteBpe(file.read())


@pytest.mark.parametrize("leaf", [1, 7, 100, 4096])
def test_tree_encoding_equals_whole_encoding(codec, leaf):
    whole = codec._encoding
    for text in ODD_TEXTS:
        text = (text or "")[: 400 if leaf == 1 else None]
        ids = codec.encode(text, leaf)
        assert ids == whole.encode_ordinary(text)
        assert codec.decode(ids, leaf) == text.encode()


def test_encode_and_decode_columns(spark):
    ranks = bpe.load_ranks(spark, RANKS)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string")
    coded = docs.withColumn("code", bpe.encode_text(F.col("text"), ranks))
    rows = coded.select("text", "code.*", bpe.decode_ids(F.col("code.ids"), ranks).alias("bytes")).collect()
    assert [bytes(r["bytes"]).decode() for r in rows] == [r["text"] or "" for r in rows]
    assert all(len(r["ids"]) == 4 * r["n_tokens"] for r in rows)
    assert isinstance(tiktoken.__version__, str)


def test_token_files_hold_the_library_ids_in_order(spark, tmp_path):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    texts = [*ODD_TEXTS, "same", "same", "A\x01B c"]
    docs = spark.createDataFrame([(100 - i, t) for i, t in enumerate(texts)] + [(None, "no id")], "doc_id long, text string")
    token_store.write_tokens(docs, str(tmp_path / "ids"), token_store.load_tokenizer(spark, path), 2)
    stored = spark.read.parquet(str(tmp_path / "ids"))
    rows = stored.select("doc_id", "n_tokens", "tokens", token_store.ids_crc32(F.col("tokens")).alias("crc")).collect()
    library = Tokenizer.from_file(path)
    wanted = {100 - i: library.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}
    wanted[None] = library.encode("no id", add_special_tokens=False).ids + [2]
    assert {r["doc_id"]: r["tokens"] for r in rows} == wanted
    assert all(r["n_tokens"] == len(r["tokens"]) for r in rows)
    assert all(r["crc"] == zlib.crc32(np.array(r["tokens"], "<u4").tobytes()) for r in rows)


def test_texts_of_western_letters_have_the_library_ids():
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        codec = token_store.WordTokenizer(file.read())
    library = Tokenizer.from_file(path)
    rng = np.random.default_rng(3)
    # Random strings, dense in endings that are cut off words, and every western letter.
    texts = ["".join(rng.choice(list("'''strvemld lé 1!\nÉSTß~×÷ª"), n)) for n in rng.integers(0, 14, 5000)]
    texts += [f"{chr(c)}a {chr(c)}" for c in range(0x20, 0x180)] + ["don't <|endoftext|>x", "", "'", "H̱ é"]
    assert [ids.tolist() for ids in codec.encode(texts)] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_a_worker_holds_few_texts_at_once():
    texts = pa.array(["x" * 1_000_000, None] * 20)
    portions = list(token_store._portions(texts))
    assert [text for portion in portions for text in portion] == [text or "" for text in texts.to_pylist()]
    assert max(sum(map(len, portion)) for portion in portions) <= token_store.PORTION


def test_results_leave_a_worker_in_small_parts(codec):
    texts = pa.array(["word " * 200_000, None, "end"] * 20)

    def code(text):
        ids = codec.encode(text or "")
        return {"n_tokens": len(ids), "ids": np.array(ids, dtype="<u4").tobytes()}

    parts = list(bpe._in_portions(iter([texts, texts[:2], texts[:0]]), code, bpe.CODE))
    wanted = {text: code(text) for text in set(texts.to_pylist())}
    assert [row for part in parts for row in part.to_pylist()] == [wanted[text] for text in [*texts.to_pylist(), *texts.to_pylist()[:2]]]
    largest = max(len(row["ids"]) for row in wanted.values())
    assert max(sum(len(row["ids"]) for row in part.to_pylist()) for part in parts) < bpe.PORTION + largest


def test_shingle_sets_leave_a_worker_in_small_parts():
    texts = [None, "", "a b", *(f"one two three four five {i}" for i in range(1000))]
    parts = list(shingle_join._sets_in_portions(iter([pa.array(texts), pa.array(texts[:5])])))
    assert max(map(len, parts)) <= shingle_join.PORTION
    wanted = [found.tolist() for found in shingle_join.shingle_sets([*texts, *texts[:5]])]
    assert [found.tolist() for part in parts for found in part] == wanted


def _measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), len(covered)


def test_quality_measures_match_plain_python(spark):
    texts = [*ODD_TEXTS, "a b c a b c a b", "f\x0cr\x0bv fr", "# $5 & |", "a a a a"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    rows = quality.measure(docs).select("text", *[f"{quality.MEASURES}.{n}" for n in names]).collect()
    assert [tuple(r)[1:] for r in rows] == [_measures(r["text"]) for r in rows]


def test_a_bad_host_loses_its_documents_and_a_small_one_does_not(spark):
    def words(seed, n=80):
        return " ".join(f"word{seed}x{i}" for i in range(n))

    rows = [("bad", words(i, 80 if i < 3 else 5)) for i in range(40)]
    rows += [("good", words(i)) for i in range(100, 300)] + [("small", words(1000, 5)), ("small", words(1001)), (None, words(1002))]
    docs = spark.createDataFrame(rows, "source string, text string")
    kept = {r["source"]: r["n"] for r in quality.judge(quality.measure(docs)).filter("_quality.kept").groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert kept == {"good": 200, "small": 1, None: 1}
    assert quality.judge(quality.measure(docs.limit(0))).count() == 0


def test_host_rates_and_verdicts_equal_plain_arithmetic(spark):
    clean, marked, short = " ".join(f"word{i}" for i in range(80)), " ".join(f"#word{i}" for i in range(80)), "few words"
    hosts = {"a": (40, 5, 2), "b": (10, 25, 5), "c": (3, 0, 1), "d": (1, 2, 0), "e": (200, 10, 0), None: (2, 2, 2)}
    rows = [(host, text) for host, n in hosts.items() for text, k in zip((clean, marked, short), n) for _ in range(k)]
    judged = quality.judge(quality.measure(spark.createDataFrame(rows, "source string, text string")))
    # A beta prior by the method of moments, from the spread of rates that chance does not explain.
    counts = {host: (sum(n), n[1] + n[2]) for host, n in hosts.items()}
    total = sum(n for n, _ in counts.values())
    mean = sum(k for _, k in counts.values()) / total
    between = sum(n * (k / n - mean) ** 2 for n, k in counts.values()) - (len(counts) - 1) * mean * (1 - mean)
    spread = between / (total - sum(n * n for n, _ in counts.values()) / total - (len(counts) - 1))
    weight = max(mean * (1 - mean) / spread - 1, 1)
    for row in judged.select("source", "text", "_quality.kept", "_quality.host_rate").distinct().collect():
        n, k = counts[row["source"]]
        rate = (k + weight * mean) / (n + weight)
        assert row["host_rate"] == pytest.approx(rate)
        assert row["kept"] == (row["text"] != short and not (rate > 0.5 and k / n > 0.5))
    # A failing host's clean documents go, and a marked document of a good host stays.
    kept = {tuple(r) for r in judged.filter("_quality.kept").select("source", "text").collect()}
    assert ("b", clean) not in kept and ("a", marked) in kept


def test_clean_documents_of_small_hosts_stay_among_many_small_hosts(spark):
    good, bad = " ".join(f"word{i}" for i in range(80)), "too short"
    for failing in (0.2, 0.7):
        rows = [(f"single{i}", bad if i < 200 * failing else good) for i in range(200)]
        rows += [("small", bad), ("small", bad), ("small", good)] if failing < 0.5 else []
        docs = spark.createDataFrame(rows, "source string, text string")
        kept = quality.judge(quality.measure(docs)).filter("_quality.kept").count()
        assert kept == sum(text == good for _, text in rows)


def test_languages_are_told_apart_on_held_out_text(spark):
    # Invented words from two alphabets of syllables.
    rng = np.random.default_rng(1)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["stra", "end", "ung", "ich"]}

    def text(lang):
        return " ".join("".join(rng.choice(syllables[lang], 3)) for _ in range(30))

    rows = [(i, text(lang), lang) for i in range(60) for lang in syllables] + [(999, None, "aa"), (998, "ka lo", None)]
    model = language.train(spark.createDataFrame(rows, "key long, text string, lang string"), min_context=20)
    tests = [("aa", text("aa")), ("bb", text("bb")), ("und", None), ("und", ""), ("und", "123 !?")]
    found = spark.createDataFrame(tests, "want string, text string")
    rows = found.select("want", language.language_of(F.col("text"), model, found).alias("got")).collect()
    assert [r["got"]["lang"] for r in rows] == [r["want"] for r in rows]
    assert all(0 <= r["got"]["score"] <= 1 for r in rows)
    np.testing.assert_allclose(np.exp2(-model.bits).sum(axis=1), 1, atol=1e-4)
    untrained = language.train(spark.createDataFrame([], "key long, text string, lang string"))
    assert untrained.predict("words") == ("und", 0.0)


def test_transcripts_are_parsed_with_unmarked_turns(spark):
    # Invented chats with two marker styles.
    marks = [{"user": "User: ", "assistant": "Bot: "}, {"user": "[me] > ", "assistant": "[ai] > "}]
    chats = [[(r, f"{marks[i % 2][r]}text {i} {k}" + "\nmore: words" * ((i + k) % 3)) for k, r in enumerate(["user", "assistant"] * 2)] for i in range(40)]
    labelled = spark.createDataFrame([(c,) for c in chats] + [(None,)], "turns array<struct<role: string, text: string>>")
    model = transcripts.train(labelled)
    assert model.parse("User: hello\nthere\nBot: note: this\nUser: bye") == [
        ("user", "hello\nthere"),
        ("assistant", "note: this"),
        ("user", "bye"),
    ]
    assert model.parse(None) == model.parse(" \n ") == []
    assert transcripts.render([("user", "hi")]) == "<|user|>\nhi\n"
    assert transcripts.train(labelled.limit(0)).parse("User: hello") == []
