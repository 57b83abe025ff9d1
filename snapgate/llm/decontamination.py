"""Benchmark passages in training documents, found through suffix arrays.

Documents are dealt into shards, a few megabytes of words each, inside the tasks
that read them.  A shard's suffix array lists the places where a passage could
start, ordered by the words that follow.  Every suffix of every benchmark item is
looked up in it by binary search, all at once, which gives all places that share
a window of words with the item.  Places that follow one another in both texts
are one verbatim match, as long as it can be.

Suffixes are ordered by as many words as a window has, because longer matches are
chains of windows.  Words that no item has match nothing, so suffixes that reach
one before the shortest window ends are left out of the array.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 10
SHARD = 1_000_000  # words in a suffix array, about
PIECE = 1 << 20  # bytes split into words at once
BLOCK = 16_000_000  # bytes of benchmark text sent to the tasks at once

# Lower-cases A-Z and turns ASCII characters that are neither letters nor digits into spaces.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

MATCHES = "array<struct<item_id: string, item_start: long, start: long, n_words: long>>"


def words_of(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text in pieces: runs of ASCII letters, digits and all
    characters beyond ASCII, with A-Z lower-cased."""
    plain, start = (text or "").encode("utf-8").translate(WORD_BYTES), 0
    while start < len(plain):
        stop = plain.find(b" ", start + PIECE)
        stop = len(plain) if stop < 0 else stop
        yield plain[start:stop].split()
        start = stop


class BenchmarkIndex:
    """The suffixes of benchmark items, as numbers of their words (from 1)."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        self.window, self.number = window, {}
        self.names, texts = [], []
        for name, text in items:
            words = [self.number.setdefault(w, len(self.number) + 1) for piece in words_of(text) for w in piece]
            if words:
                self.names.append(name)
                texts.append(words)
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        reach = np.minimum(sizes, window)  # words in each item's windows
        starts = sizes - reach + 1
        self.item = np.repeat(np.arange(len(texts)), starts)
        self.offset = np.arange(len(self.item)) - np.repeat(np.cumsum(starts) - starts, starts)
        self.reach = reach[self.item]
        self.shortest = int(reach.min(initial=window))
        self.suffixes = np.zeros((len(self.item), window), dtype=np.int64)
        for row, (item, offset) in enumerate(zip(self.item.tolist(), self.offset.tolist())):
            words = texts[item][offset : offset + window]
            self.suffixes[row, : len(words)] = words

    def numbers(self, text: str | None) -> np.ndarray:
        """A text's words as numbers, 0 for words that no item has."""
        pieces = [np.fromiter(map(self.number.get, words, repeat(0)), dtype=np.int32, count=len(words)) for words in words_of(text)]
        return np.concatenate(pieces) if pieces else np.zeros(0, dtype=np.int32)


class SuffixArray:
    """A shard's possible match places in the order of the words that follow."""

    def __init__(self, words: np.ndarray, index: BenchmarkIndex):
        """``words`` holds the documents' numbers, each document followed by a 0."""
        self.words = np.concatenate((words, np.zeros(index.window, dtype=words.dtype)))
        stops = np.flatnonzero(self.words == 0)
        known = np.flatnonzero(words)
        places = known[stops[np.searchsorted(stops, known)] - known >= index.shortest]
        # Several words fit into one sort key.
        bits = len(index.number).bit_length()
        fit, keys = max(63 // max(bits, 1), 1), []
        for first in range(0, index.window, fit):
            key = np.zeros(len(places), dtype=np.int64)
            for k in range(first, min(first + fit, index.window)):
                key = (key << bits) | self.words[places + k]
            keys.append(key)
        self.places = places[np.lexsort(keys[::-1])]

    def _bound(self, suffixes: np.ndarray, reach: np.ndarray, after: bool) -> np.ndarray:
        """For each suffix how many places come before (``after``: or share) its first ``reach`` words."""
        low, high = np.zeros(len(suffixes), dtype=np.int64), np.full(len(suffixes), len(self.places), dtype=np.int64)
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            order = np.zeros(len(open_), dtype=np.int64)  # of the place's words against the suffix's
            for k in range(suffixes.shape[1]):
                step = np.sign(self.words[self.places[middle] + k] - suffixes[open_, k])
                order = np.where((order == 0) & (k < reach[open_]), step, order)
            goes_on = order <= 0 if after else order < 0
            low[open_[goes_on]] = middle[goes_on] + 1
            high[open_[~goes_on]] = middle[~goes_on]
        return low

    def find(self, index: BenchmarkIndex) -> tuple[np.ndarray, np.ndarray]:
        """(suffix, place) of every window that a benchmark suffix shares with the shard."""
        first = self._bound(index.suffixes, index.reach, after=False)
        found = self._bound(index.suffixes, index.reach, after=True) - first
        suffix = np.repeat(np.arange(len(found)), found)
        nth = np.arange(len(suffix)) - np.repeat(np.cumsum(found) - found, found)
        return suffix, self.places[first[suffix] + nth]


def longest_matches(index: BenchmarkIndex, words: np.ndarray) -> np.ndarray:
    """Rows (item, item_start, place, n_words): the maximal verbatim matches in a shard."""
    suffix, place = SuffixArray(words, index).find(index)
    item, offset = index.item[suffix], index.offset[suffix]
    order = np.lexsort((place, place - offset, item))
    item, offset, place, reach = item[order], offset[order], place[order], index.reach[suffix[order]]
    follows = (item[1:] == item[:-1]) & (place[1:] == place[:-1] + 1) & (offset[1:] == offset[:-1] + 1)
    starts = np.flatnonzero(np.concatenate((np.ones(min(len(place), 1), dtype=bool), ~follows)))
    ends = np.append(starts[1:], len(place))[: len(starts)] - 1
    return np.column_stack((item[starts], offset[starts], place[starts], place[ends] + reach[ends] - place[starts]))


def _search(texts: pd.Series, index: BenchmarkIndex) -> pd.DataFrame:
    """``n_words, matches`` for each text; texts are searched a shard at a time."""
    n_words, matches, shard, held = [], [[] for _ in range(len(texts))], [], 0

    def close(first: int) -> None:
        ends = np.cumsum([len(d) for d in shard])
        found = longest_matches(index, np.concatenate(shard))
        document = np.searchsorted(ends, found[:, 2], side="right")
        for doc, (item, item_start, place, length) in zip(document.tolist(), found.tolist()):
            start = place - (int(ends[doc - 1]) if doc else 0)
            matches[first + doc].append({"item_id": index.names[item], "item_start": item_start, "start": start, "n_words": length})

    for at, text in enumerate(texts):
        numbers = index.numbers(text)
        n_words.append(len(numbers))
        shard.append(np.append(numbers, np.int32(0)))
        held += len(numbers) + 1
        if held >= SHARD or at == len(texts) - 1:
            close(at + 1 - len(shard))
            shard, held = [], 0
    return pd.DataFrame({"n_words": n_words, "matches": matches})


def search_text(text: Column, index: Broadcast) -> Column:
    """A struct (n_words, matches) per text for the items of one :class:`BenchmarkIndex`."""

    @F.pandas_udf(f"n_words long, matches {MATCHES}")
    def search(texts: pd.Series) -> pd.DataFrame:
        return _search(texts, index.value)

    return search(text)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Adds ``n_words``, ``n_hit`` and ``matches`` to ``docs`` (text: string).

    A match is a run of words that a document shares with an item of
    ``benchmark`` (item_id, text), at least ``window`` words long and as long as
    it can be; a shorter item matches as a whole.  ``matches`` holds each one's
    item_id (as string), its first word in the item and in the document (from 0)
    and its number of words; ``n_hit`` counts the document's words inside any.
    A null or empty text has no words, and an item without words matches
    nothing.  Columns of these names in ``docs`` are replaced.

    The items are sent to the tasks in blocks of bounded size; documents are
    read once per block.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").filter("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK) or 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    rows = docs.drop("n_words", "n_hit", "matches")
    found = []
    for number in range(blocks):
        own = [tuple(row) for row in items.filter(block == number).orderBy("item_id", "text").collect()]
        index = docs.sparkSession.sparkContext.broadcast(BenchmarkIndex(own, window))
        found.append(search_text(F.col("text"), index))
    names = [f"found {number}" for number in range(blocks)]
    searched = rows.select("*", *[f.alias(n) for f, n in zip(found, names)])
    matches = reduce(F.concat, [F.col(f"`{n}`.matches") for n in names])
    return searched.select(*rows.columns, F.col(f"`{names[0]}`.n_words").alias("n_words"), matches.alias("matches")).select(
        *rows.columns, "n_words", F.expr(WORDS_HIT).alias("n_hit"), "matches"
    )


# The length of the union of the matches: in order of their starts, each adds what lies beyond the ones before.
WORDS_HIT = """
aggregate(
  array_sort(transform(matches, m -> struct(m.start AS low, m.start + m.n_words AS high))),
  struct(0L AS n, 0L AS covered),
  (t, m) -> struct(t.n + greatest(m.high - greatest(m.low, t.covered), 0L) AS n, greatest(m.high, t.covered) AS covered),
  t -> t.n)
"""


def without_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no passage of the benchmark, with their columns as they were."""
    marked = docs.select(F.struct(*docs.columns).alias("document"), "text")
    return find_passages(marked, benchmark, window).filter("n_hit = 0").select("document.*")
