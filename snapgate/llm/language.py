"""Language identification by prediction by partial matching.

For each language the text is modelled byte by byte: a byte is predicted from
the longest context of preceding bytes (up to ``order``) that the language's
tree holds; a byte never seen after that context costs an escape and is
predicted from the next shorter one, with the bytes already ruled out excluded.
The statistics are frozen after training, so the code length of a text under
each language is exact and depends on nothing but the text.  The language with
the shortest code wins.

Because the trees are frozen they compile into one automaton shared by all
languages: ``step[state, byte]`` gives the longest known context after a byte,
``bits[state, byte]`` the code length per language.  Scoring is table lookups
over whole Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
ORDER = 3
SLICE = 1 << 20  # bytes scored at once, so that a very long text needs no more memory
EVIDENCE = 64  # bytes whose evidence the score reflects
FOUND = pa.struct([("lang", pa.string()), ("score", pa.float64())])


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    step: np.ndarray  # [state, byte] -> state
    bits: np.ndarray  # [state, byte, language] -> code length in bits

    def code_lengths(self, data: bytes) -> np.ndarray:
        """Bits that each language needs for ``data``."""
        total = np.zeros(len(self.languages))
        text = np.frombuffer(b"\n" * ORDER + data, dtype=np.uint8)
        for start in range(0, len(data), SLICE):
            piece = text[start : start + SLICE + ORDER]
            size = len(piece) - ORDER
            state = np.zeros(size, dtype=np.int32)
            for back in range(ORDER):
                state = self.step[state, piece[back : back + size]]
            total += self.bits[state, piece[ORDER:]].sum(axis=0, dtype=np.float64)
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or text is None or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        data = text.encode("utf-8", "replace")
        bits = self.code_lengths(data)
        odds = np.exp2((bits.min() - bits) * min(1.0, EVIDENCE / len(data)))
        best = int(bits.argmin())
        return self.languages[best], float(odds[best] / odds.sum())


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of each byte with the ORDER bytes before it, by language."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            pad = b"\n" * ORDER
            data = np.frombuffer(pad + pad.join(t.encode("utf-8", "replace") for t in texts), dtype=np.uint8)
            gram = np.zeros(len(data) - ORDER, dtype=np.int64)
            for back in range(ORDER + 1):
                gram = gram << 8 | data[back : len(data) - ORDER + back]
            grams, n = np.unique(gram, return_counts=True)
            yield pd.DataFrame({"lang": lang, "gram": grams, "n": n})


def train(labelled: DataFrame, docs_per_language: int = 500, min_context: int = 200) -> LanguageModel:
    """Learns from ``labelled`` (key, text, lang); rows with a null text or lang are ignored.

    Each language learns from about ``docs_per_language`` whole documents,
    picked by a hash of ``key``, so the counts gathered to build the model stay
    within a size that does not grow with the table.  Contexts seen fewer than
    ``min_context`` times fall back to their shorter ones.  Without any row the
    model knows no language and predicts ``und``.
    """
    known = labelled.filter("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((1, 256), np.int32), np.zeros((1, 256, 0), np.float32))
    share = F.create_map(*[F.lit(v) for lang, n in sizes.items() for v in (lang, min(1.0, docs_per_language / n))])
    draw = F.pmod(F.xxhash64("key"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    grams = (
        known.filter(draw < share[F.col("lang")])
        .select("lang", "text")
        .mapInPandas(_count_grams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    return build_model(sorted(grams["lang"].unique()), grams, min_context)


def build_model(languages: list[str], grams: pd.DataFrame, min_context: int) -> LanguageModel:
    """Compiles the languages' context trees into one automaton."""
    column = grams["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy()
    gram, n = grams["gram"].to_numpy(), grams["n"].to_numpy(dtype=np.float64)
    states: dict[tuple[int, int], int] = {(0, 0): 0}  # (context length, context bytes) -> state
    tables = []
    for order in range(ORDER + 1):
        context = (gram >> 8) & ((1 << 8 * order) - 1)
        found, place = np.unique(context, return_inverse=True)
        counts = np.zeros((len(found), 256, len(languages)))
        np.add.at(counts, (place, gram & 255, column), n)
        tail = (1 << 8 * max(order - 1, 0)) - 1
        for i, c in enumerate(found.tolist()):
            known = order == 0 or ((order - 1, c >> 8) in states and (order - 1, c & tail) in states)
            if order and not (known and counts[i].sum() >= min_context):
                continue
            shorter = tables[states[order - 1, c & tail]] if order else np.full((256, len(languages)), 1 / 256)
            states[order, c] = len(tables)
            tables.append(_predict_bytes(counts[i], shorter))
    step = np.zeros((len(tables), 256), dtype=np.int32)
    for (length, context), state in states.items():
        for byte in range(256):
            after, size = context << 8 | byte, min(length + 1, ORDER)
            while (size, after & ((1 << 8 * size) - 1)) not in states:
                size -= 1
            step[state, byte] = states[size, after & ((1 << 8 * size) - 1)]
    return LanguageModel(languages, step, -np.log2(np.stack(tables)).astype(np.float32))


def _predict_bytes(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Byte probabilities [byte, language] after a context with these counts.

    The escape gets as much weight as there are distinct bytes seen; its share
    goes to the unseen bytes in proportion to the shorter context's prediction.
    """
    seen = counts > 0
    total, distinct = counts.sum(axis=0), seen.sum(axis=0)
    rest = np.where(seen, 0.0, shorter)
    left = rest.sum(axis=0)
    escape = np.where(total == 0, 1.0, np.where(left > 0, distinct / np.maximum(total + distinct, 1), 0.0))
    return (1 - escape) * counts / np.maximum(total, 1) + escape * rest / np.maximum(left, 1e-300)


def language_of(text: Column, model: LanguageModel, df: DataFrame) -> Column:
    """A struct (lang, score) for each text of ``df``: the language with the
    shortest code and its share of the odds (0 to 1, ties to the first name).
    A text that is null or has no letter is ``und`` with score 0."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [dict(zip(FOUND.names, shared.value.predict(t.as_py()))) for t in texts]
        return pa.array(found, FOUND)

    return predict(text)
