"""Near-duplicate documents: an exact Jaccard self-join on word shingles.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least 0.75.  Comparing all pairs is out of the question, so the
join uses multi-match prefixes.  All shingles have one global order, rare ones
first.  If two sets of at least n shingles overlap enough to link, they share at
least l shingles among the first n - ceil(0.75 n) + l of each.  With l = 1 that is
the usual prefix filter.  Where a document's prefix holds frequent shingles,
and so promises many candidates, its prefix is lengthened and a pair must share
correspondingly more before it is verified.  How much exactly follows from both
sizes: sets of n shingles each must share 6/7 n, and what lies beyond a prefix
can hold only 3/4 n less what was asked of it.

Large groups of near copies would still give a candidate for every pair.  They
are joined first, by comparing each document with the most typical one of its
group; after that only pairs in different components matter, and shingles that
stay within one component drop out.  No link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgate.llm.graph import components
from snapgate.llm.ordering import settle, with_rank
from snapgate.sizing import bounded_broadcast

WORDS = 5  # in a shingle
FREQUENT = 16  # documents that make a shingle frequent
MOST_FREQUENT = 200_000  # shingles whose frequency orders prefixes; it changes costs, never results
MATCHES = 3  # shared shingles asked of documents with rare prefixes
CHUNK = 1 << 18  # bytes of text hashed at once
PORTION = 256  # documents whose shingles a Python worker holds at once
HUB_KEYS = 3  # frequent shingles by which a document looks for its group's typical member

_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


# SplitMix64's finalizer: shifts and factors that spread every input bit over all output bits.
_SHIFTS = np.array([30, 27, 31], dtype=np.uint64)
_FACTORS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _SHIFTS[0])) * _FACTORS[0]
    x = (x ^ (x >> _SHIFTS[1])) * _FACTORS[1]
    return x ^ (x >> _SHIFTS[2])


_BYTES = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_PLACES = _mix(np.arange(1001, 1001 + WORDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
_BASE = np.uint64(0xD6E8FEB86659FD93)
_BACK = np.uint64(pow(int(_BASE), -1, 1 << 64))


@lru_cache(maxsize=None)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.cumprod(np.full(1 << bits, base, dtype=np.uint64), dtype=np.uint64) for base in (_BASE, _BACK))


def _hash_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every shingle of the texts, in order, and where each text's begin."""
    data = np.frombuffer(b"\n".join([*texts, b""]).translate(_LOWER), dtype=np.uint8)
    gap = np.ones(len(data) + 1, dtype=bool)
    gap[1:] = _SPACE[data]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    power, back = _powers(len(data).bit_length())
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(_BYTES[data] * power[: len(data)], dtype=np.uint64)))
    words = _mix((sums[ends] - sums[starts]) * back[starts])
    first = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in texts]))
    size = np.diff(first)
    # A text of fewer words is padded, so that it has one window.
    windows = np.maximum(size - WORDS + 1, size > 0)
    begin = np.concatenate(([0], np.cumsum(windows)))
    places = np.repeat(first[:-1] - begin[:-1], windows) + np.arange(begin[-1])
    width = np.repeat(np.minimum(size, WORDS), windows)
    total = width.astype(np.uint64)
    padded = np.append(words, np.zeros(WORDS, dtype=np.uint64))
    for i in range(WORDS):
        total = total + np.where(i < width, padded[places + i], np.uint64(0)) * _PLACES[i]
    return _mix(total).view(np.int64), begin


def shingle_sets(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes.

    Words are what stands between ASCII white space, with A-Z in lower case.  A
    text of fewer than five words is one shingle; one without words has none.
    """
    for hashes, starts in _in_chunks(texts):
        for start, end in zip(starts[:-1], starts[1:]):
            found = np.sort(hashes[start:end])
            yield found[np.append(True, found[1:] != found[:-1])] if end > start else found


def _sets_in_portions(batches: Iterator[pa.Array]) -> Iterator[tuple[np.ndarray, ...]]:
    """The shingle sets of all texts in order, those of a few documents at a time."""
    for texts in batches:
        yield from batched(shingle_sets(text.as_py() for text in texts), PORTION)


def _in_chunks(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    chunk, size = [], 0
    for text in texts:
        chunk.append((text or "").encode("utf-8", "replace"))
        size += len(chunk[-1])
        if size >= CHUNK:
            yield _hash_windows(chunk)
            chunk, size = [], 0
    if chunk:
        yield _hash_windows(chunk)


def _needed(size: int) -> int:
    """The least overlap with which a set of this size can link to any other."""
    return -(-3 * size // 4)


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles found more than once in a batch; one in many documents is so in some batch."""
    for batch in batches:
        texts = (text.as_py() for text in batch["text"])
        hashes = np.concatenate([np.zeros(0, dtype=np.int64), *(hashes for hashes, _ in _in_chunks(texts))])
        hashes.sort()
        again, n = np.unique(hashes[1:][hashes[1:] == hashes[:-1]], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(again), pa.array(n + 1)], ["shingle", "n"])


def frequent_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles over all documents, sorted, and their counts."""
    counts = docs.select("text").mapInArrow(_count_shingles, "shingle long, n long")
    total = counts.groupBy("shingle").agg(F.sum("n").alias("n")).filter(F.col("n") >= FREQUENT)
    top = total.orderBy(F.desc("n"), "shingle").limit(MOST_FREQUENT).toPandas().sort_values("shingle")
    return top["shingle"].to_numpy(dtype=np.int64), top["n"].to_numpy(dtype=np.int64)


PREFIX = "n_shingles long, set_key long, matches int, base int, prefix array<long>, typical double, hubs array<long>"
PREFIX_KIND = pa.struct(
    [
        ("n_shingles", pa.int64()),
        ("set_key", pa.int64()),
        ("matches", pa.int32()),
        ("base", pa.int32()),
        ("prefix", pa.list_(pa.int64())),
        ("typical", pa.float64()),
        ("hubs", pa.list_(pa.int64())),
    ]
)


def prefix_of(found: np.ndarray, frequent: np.ndarray, counts: np.ndarray) -> tuple:
    """A set's row of ``PREFIX``: its size and key, the shared shingles asked of
    its candidates, the length of the plain prefix, the lengthened prefix, the
    share of frequent shingles, and the keys by which it looks for its group."""
    size = len(found)
    if not size:
        return 0, None, 0, 0, [], 0.0, []
    key = int(found.sum())
    base = size - _needed(size) + 1
    place = np.minimum(np.searchsorted(frequent, found), max(len(frequent) - 1, 0))
    common = frequent[place] == found if len(frequent) else np.zeros(size, dtype=bool)
    if not common.any():
        matches = min(_needed(size), MATCHES)
        return size, key, matches, base, found[: base + matches - 1], 0.0, []
    often = np.where(common, counts[place], 0)
    order = np.argsort(np.log2(1 + often).astype(np.int8), kind="stable")  # ties stay in the order of their hash
    cost = int(often[order[:base]].sum())
    matches = min(_needed(size), MATCHES + int(4 * np.log2(1 + cost)))
    typical = float(common.mean())
    hubs = found[common][:HUB_KEYS] if typical >= 0.5 else []
    return size, key, matches, base, found[order[: base + matches - 1]], typical, hubs


def _overlap_links(pairs: DataFrame, docs: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Of the pairs (a, b: set keys), those whose whole sets are similar enough."""
    keys = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    texts = prefixes.join(keys, "set_key", "left_semi").groupBy("set_key").agg(F.min("text_key").alias("text_key"))
    wanted = bounded_broadcast(texts.select(F.col("text_key").alias("_wanted")).checkpoint())

    @F.arrow_udf("array<long>")
    def all_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for found in _sets_in_portions(batches):
            yield pa.array(found, pa.list_(pa.int64()))

    sets = (
        docs.select("text", F.xxhash64("text").alias("text_key"))
        .join(wanted, F.col("text_key") == F.col("_wanted"), "left_semi")
        .dropDuplicates(["text_key"])
        .select("text_key", all_shingles("text").alias("found"))
        .join(texts, "text_key")
        .select("set_key", "found")
        .checkpoint()
    )
    both = pairs.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b")
    common = F.size(F.array_intersect("a_set", "b_set"))
    return both.filter(100 * common >= 75 * (F.size("a_set") + F.size("b_set") - common)).select("a", "b")


def _hub_pairs(prefixes: DataFrame) -> DataFrame:
    """Pairs of each document with the most typical one that shares a frequent shingle."""
    keyed = prefixes.select("set_key", "typical", F.explode("hubs").alias("hub")).distinct()
    hubs = keyed.groupBy("hub").agg(F.max_by("set_key", "typical").alias("a"))
    return keyed.join(hubs, "hub").select("a", F.col("set_key").alias("b")).filter("a <> b").distinct()


def _prefix_pairs(prefixes: DataFrame, roots: DataFrame) -> DataFrame:
    """Candidate pairs of different components that share enough prefix shingles."""
    sets = prefixes.filter("n_shingles > 0").select("set_key", F.posexplode("prefix").alias("place", "shingle"))
    rooted = sets.join(bounded_broadcast(roots.toDF("set_key", "root")), "set_key", "left")
    postings = rooted.withColumn("root", F.coalesce("root", "set_key"))
    across = postings.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    # Numbers take half the room of hashes while they fit an integer.
    crossing = with_rank(across.filter("low < high").select("shingle"), ["shingle"], "number")
    crossing = crossing.withColumn("number", F.col("number").cast("int" if crossing.count() < 2**31 else "long"))
    shared = (
        postings.join(bounded_broadcast(crossing), "shingle")
        .groupBy("set_key", "root")
        .agg(F.array_sort(F.collect_set(F.struct("place", "number"))).alias("found"))
    )
    sizes = prefixes.groupBy("set_key").agg(F.first("n_shingles").alias("size"), F.first("matches").alias("matches"), F.first("base").alias("base"))
    side = (
        shared.join(sizes, "set_key")
        .select("set_key", "root", "size", "matches", F.col("found.number").alias("found"), F.expr("filter(found, f -> f.place < base)").alias("keys"))
        .checkpoint()
    )
    keyed = side.select("set_key", "root", "size", F.inline("keys").alias("place", "key"))
    overlap = F.expr("(3 * (a_size + b_size) + 6) div 7")  # what sets of these sizes must share
    a, b = (keyed.select([F.col(c).alias(f"{name}_{c}") for c in keyed.columns]) for name in "ab")
    meeting = a.join(
        b,
        (F.col("a_key") == F.col("b_key"))
        & (F.col("a_set_key") < F.col("b_set_key"))
        & (F.col("a_root") != F.col("b_root"))
        & (4 * F.least("a_size", "b_size") >= 3 * F.greatest("a_size", "b_size"))
        # The first shingle that two similar sets share has all the others after it in both.
        & (F.col("a_place") + overlap <= F.col("a_size"))
        & (F.col("b_place") + overlap <= F.col("b_size")),
    )
    pairs = meeting.select(F.col("a_set_key").alias("a"), F.col("b_set_key").alias("b")).distinct()
    # Of all that two sets share, only what lies beyond the prefix that ends first may be missing from both prefixes.
    found = side.select("set_key", "size", F.expr("(3 * size + 3) div 4 - matches").alias("beyond"), "found")
    return (
        pairs.join(found.toDF("a", "a_size", "a_beyond", "a_found"), "a")
        .join(found.toDF("b", "b_size", "b_beyond", "b_found"), "b")
        .filter(F.size(F.array_intersect("a_found", "b_found")) >= overlap - F.greatest("a_beyond", "b_beyond"))
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id: long, text: string) to ``doc_id, text_key, n_shingles, component_id, component``.

    One row per row of ``docs``.  ``component_id`` is the smallest doc_id that
    links reach, the document's own included; ``text_key`` hashes the text.  Null
    and wordless texts have no shingles and link with nothing.  Repeated rows
    and repeated ids are documents of their own that link like any others; a
    null id never names a component that has another id.  ``component`` (null
    without shingles) tells components apart whose ids are the same.  Sets and shingles are
    told apart by 64-bit hashes.
    """
    docs = docs.select("doc_id", "text")
    shared = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs))

    @F.arrow_udf(PREFIX)
    def prefix(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sets in _sets_in_portions(batches):
            yield pa.array([dict(zip(PREFIX_KIND.names, prefix_of(found, *shared.value))) for found in sets], PREFIX_KIND)

    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), prefix("text").alias("p"))
    prefixes = settle(keyed.select("doc_id", "text_key", "p.*"), "shingles")

    grouped = _overlap_links(_hub_pairs(prefixes).checkpoint(), docs, prefixes).checkpoint()
    candidates = _prefix_pairs(prefixes, components(grouped)).checkpoint()
    links = grouped.unionByName(_overlap_links(candidates, docs, prefixes))
    roots = components(links)

    own = prefixes.filter("set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("least"))
    rooted = own.join(roots.toDF("set_key", "root"), "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(least, "root").select("set_key", "component_id", F.col("root").alias("component"))
    return (
        prefixes.select("doc_id", "text_key", "n_shingles", "set_key")
        .join(named, "set_key", "left")
        .select("doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "component")
    )
