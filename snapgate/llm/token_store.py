"""Token ids in Parquet, laid out for selective reads.

Every document is a row with its ids as a list column.  Ids are dictionary
encoded (a vocabulary fits in one dictionary page), the ascending document ids
and lengths are delta encoded, and row groups and pages are kept small enough
that the footer's and pages' value ranges let a reader fetch a range of
documents, or the lengths alone, without reading the other ids.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WRITER = {
    "parquet.writer.version": "v2",  # delta encoding where no dictionary is used
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
}
KNOWN_WORDS = 250_000  # words after which a Python worker forgets those it has not met since as many words ago
PORTION = 4_000_000  # characters of the texts that are encoded together
MARK = "\x01"  # stands between words that are encoded together
WORD_END = "</w>"  # ends the last token of every piece that is merged on its own

# The normalizing and cutting that ``Pieces`` does by itself.
LOWER_CASE = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
CUTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPLIT = {"type": "Split", "pattern": {"Regex": CUTS}, "behavior": "Removed", "invert": True}
BYTES = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
# How byte-level vocabularies write the bytes of western letters that are no printable Latin-1 characters.
BYTE_LETTERS = {byte: 0x121 + i for i, byte in enumerate([*range(0x7F, 0xA1), 0xAD])}
WESTERN = re.compile(r"[\n -~À-ÖØ-öø-ÿ]*")
SPACE, LETTER, DIGIT, SYMBOL = range(4)
KIND = np.full(256, SYMBOL, dtype="u1")  # of each byte of a lower-cased western text
KIND[list(b" \n")], KIND[list(b"0123456789")] = SPACE, DIGIT
KIND[ord("a") : ord("z") + 1] = KIND[128:] = LETTER


class Remembered:
    """The ids of words, learned once and kept for as long as they keep coming up."""

    def __init__(self, learn: Callable[[list[str]], Iterable[bytes]]):
        self._learn = learn
        self._known: dict[str, bytes] = {}
        self._earlier: dict[str, bytes] = {}

    def recall(self, words: set[str]) -> dict[str, bytes]:
        """The ids of at least the given words."""
        if len(self._known) > KNOWN_WORDS:
            self._earlier, self._known = self._known, {}
        wanted = words.difference(self._known)
        met = wanted.intersection(self._earlier)
        self._known.update((word, self._earlier[word]) for word in met)
        new = list(wanted.difference(met))
        for start in range(0, len(new), 2000):
            some = new[start : start + 2000]
            self._known.update(zip(some, self._learn(some), strict=True))
        return self._known


class Pieces:
    """Encodes texts of western letters piece by piece.

    Such texts need no Unicode tables: they are lower-cased and cut as arrays of
    bytes, and only the merges of each distinct piece are left to the tokenizers library."""

    def __init__(self, parts: dict):
        bare = {"normalizer": None, "pre_tokenizer": None, "added_tokens": []}
        self._tokenizer = Tokenizer.from_str(json.dumps(parts | bare))
        vocabulary = parts["model"]["vocab"]
        self._is_end = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._is_end[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self._added = [token["content"] for token in parts["added_tokens"]]
        self._memory = Remembered(self._learn)

    @staticmethod
    def fits(parts: dict) -> bool:
        """Whether the tokenizer normalizes, cuts and merges in the way that this class relies on."""
        model = parts["model"]
        return (
            parts["normalizer"] == {"type": "Sequence", "normalizers": LOWER_CASE}
            and parts["pre_tokenizer"] == {"type": "Sequence", "pretokenizers": [SPLIT, BYTES]}
            and not (parts["truncation"] or parts["padding"] or parts["post_processor"])
            and (model["type"], model["end_of_word_suffix"]) == ("BPE", WORD_END)
            and not (model["dropout"] or model["continuing_subword_prefix"] or model.get("ignore_merges"))
            and sum(len(token) == 1 and token + WORD_END in model["vocab"] for token in model["vocab"]) == 256
        )

    def takes(self, text: str) -> bool:
        return WESTERN.fullmatch(text) is not None and not any(token in text for token in self._added)

    def _learn(self, pieces: list[str]) -> list[bytes]:
        written = "\n".join(pieces).encode().decode("latin-1").translate(BYTE_LETTERS).split("\n")
        ids = np.array(self._tokenizer.encode_batch_fast([written], is_pretokenized=True, add_special_tokens=False)[0].ids, dtype="<u4")
        ends = (4 * (np.flatnonzero(self._is_end[ids]) + 1)).tolist()
        packed = ids.tobytes()
        return [packed[start:end] for start, end in zip([0, *ends[:-1]], ends, strict=True)]

    @staticmethod
    def _starts(data: np.ndarray, kind: np.ndarray) -> np.ndarray:
        """Whether a piece starts at each byte: runs of letters or symbols, single digits, and endings such as 's."""
        starts = (kind != SPACE) & ((kind == DIGIT) | (kind != np.concatenate(([SPACE], kind[:-1]))))
        quotes = np.flatnonzero(starts & (data == ord("'")))
        first, second = data[quotes + 1], data[quotes + 2]
        one = np.isin(first, list(b"stmd"))
        two = (np.isin(first, list(b"rv")) & (second == ord("e"))) | ((first == ord("l")) & (second == ord("l")))
        starts[quotes[one | two] + 1] = False
        for after in (quotes[one] + 2, quotes[two] + 3):
            starts[after] |= kind[after] == LETTER
        return starts

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        coded = [text.lower().encode() for text in texts]
        data = np.frombuffer(b"\n".join([*coded, b"\n\n"]), dtype="u1")
        kind = KIND[data]
        starts = self._starts(data, kind)
        solid = kind != SPACE
        places = np.append(np.flatnonzero(starts[solid]), np.count_nonzero(solid)).astype("i4")
        pieces = pa.StringArray.from_buffers(len(places) - 1, pa.py_buffer(places), pa.py_buffer(data[solid])).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        known = self._memory.recall(set(distinct))
        packed = [known[piece] for piece in distinct]
        sizes = np.array([len(ids) // 4 for ids in packed], dtype="i8")
        which = pieces.indices.to_numpy()
        # Each piece's ids are copied from where they stand among those of the distinct pieces.
        counts = sizes[which]
        ends = np.concatenate(([0], np.cumsum(counts)))
        shifts = (np.cumsum(sizes) - sizes)[which] - ends[:-1]
        ids = np.frombuffer(b"".join(packed), dtype="<u4")[np.repeat(shifts, counts) + np.arange(ends[-1])]
        bounds = np.cumsum([0, *[len(text) + 1 for text in coded]])
        cuts = ends[np.searchsorted(np.flatnonzero(starts), bounds)].tolist()
        return [ids[start:end] for start, end in zip(cuts, cuts[1:])]


class WordTokenizer:
    """Encodes texts word by word through the tokenizers library.

    Valid for tokenizers that drop white space and encode what stands between
    on its own: the ids of a text are then those of its words in order.  Each
    distinct word is encoded once and remembered for as long as it keeps coming up.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._mark = np.array(self._ids([MARK])[0], dtype="<u4")
        self._memory = Remembered(self._learn)
        parts = json.loads(definition)
        self._pieces = Pieces(parts) if Pieces.fits(parts) else None

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> list[bytes]:
        """Encodes many words in one call, told apart by the mark between them."""
        plain = [w for w in words if MARK not in w]
        found = {word: np.array(self._ids([word])[0], dtype="<u4").tobytes() for word in set(words).difference(plain)}
        if plain:
            ids = np.array(self._ids([f" {MARK} ".join(plain)])[0], dtype="<u4")
            width = len(self._mark)
            ends = np.flatnonzero(np.all([ids[i : len(ids) - width + 1 + i] == m for i, m in enumerate(self._mark)], axis=0))
            if len(ends) != len(plain) - 1:
                raise ValueError("the tokenizer joins words with the mark between them")
            starts = np.concatenate(([0], ends + width))
            for word, start, end in zip(plain, starts, np.append(ends, len(ids)), strict=True):
                found[word] = ids[start:end].tobytes()
        return [found[word] for word in words]

    def _by_words(self, text: str) -> np.ndarray:
        words = text.replace("\n", " ").split(" ")
        known = self._memory.recall(set(words))
        return np.frombuffer(b"".join([known[word] for word in words]), dtype="<u4")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers."""
        western = [self._pieces is not None and self._pieces.takes(text) for text in texts]
        chosen = [text for text, plain in zip(texts, western) if plain]
        encoded = iter(self._pieces.encode(chosen) if chosen else ())
        return [next(encoded) if plain else self._by_words(text) for text, plain in zip(texts, western)]


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def _portions(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, a bounded number of characters at a time; null texts are empty."""
    portion, size = [], 0
    for text in texts:
        portion.append(text.as_py() or "")
        size += len(portion[-1])
        if size >= PORTION:
            yield portion
            portion, size = [], 0
    yield portion


def load_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer's definition (a few megabytes), sent once to every executor."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def token_ids(text: Column, tokenizer: Broadcast, end_id: int) -> Column:
    """The token ids of each text as an array, closed by ``end_id``; a null text
    has the end id alone."""
    end = np.array([end_id], dtype="<u4")

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _tokenizer(tokenizer.value)
        sizes, parts = [0], []
        for portion in _portions(texts):
            ids = codec.encode(portion)
            sizes += [len(i) + 1 for i in ids]
            parts += [np.concatenate([part for i in ids for part in (i, end)])] if ids else []
        values = np.concatenate(parts) if parts else end[:0]
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(values.view("<i4")))

    return encode(text)


def write_tokens(docs: DataFrame, folder: str, tokenizer: Broadcast, end_id: int) -> None:
    """Writes ``docs`` (doc_id: long, text: string) to ``folder`` as rows
    (doc_id, n_tokens, tokens) in ascending doc_id order, within and across files.

    Rows are dealt out by doc_id before they are tokenized, so each text is
    tokenized once.  Null ids come first; rows that repeat an id all stay, in
    the order of their text.
    """
    (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", "text")
        .select("doc_id", token_ids(F.col("text"), tokenizer, end_id).alias("tokens"))
        .select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), "tokens")
        .write.options(**WRITER)
        .parquet(folder)
    )


def ids_crc32(tokens: Column) -> Column:
    """The unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("long")
    def crc(column: pa.Array) -> pa.Array:
        ids, bounds = column.values.to_numpy(), column.offsets.to_numpy()
        return pa.array([zlib.crc32(ids[start:end]) for start, end in zip(bounds, bounds[1:])], pa.int64())

    return crc(tokens)
