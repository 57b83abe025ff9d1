"""Byte-level BPE encoding and decoding as a tree reduction.

A text is halved until its pieces are short, the pieces are encoded on their
own, and neighbours are joined pairwise up the tree.  Tokens near the seam may
be wrong, because the split pattern and the merges saw only one side.  So a join
re-encodes a window around the seam and widens it until both its edges lie where
the split pattern must end a match whatever surrounds it: a letter, digit or
other visible character followed by white space, or the end of a run of letters
or of digits.  Tokens outside such a window cannot change.  Joining is
associative, so the ids do not depend on where the text was halved.

Decoding concatenates the tokens' bytes up the same kind of tree.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MATCH_END = regex.compile(r"(?<=\P{White_Space})(?=\p{White_Space})|(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})")
LEAF = 4096  # characters encoded without halving
SEAM = 64  # characters on each side of a seam in the first window
PORTION = 1 << 22  # bytes of results that a Python worker holds at once
CODE = pa.struct([("n_tokens", pa.int64()), ("ids", pa.binary())])


class ByteBpe:
    """Encoder and decoder for one table of ranks (lines of base64 token, space, rank)."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        self._encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._token = {rank: token for token, rank in ranks.items()}

    def encode(self, text: str, leaf: int = LEAF) -> list[int]:
        return self._encode(text, 0, len(text), leaf)

    def _encode(self, text: str, start: int, end: int, leaf: int) -> list[int]:
        if end - start <= max(leaf, 1):
            return self._encoding.encode_ordinary(text[start:end])
        seam = (start + end) // 2
        left, right = self._encode(text, start, seam, leaf), self._encode(text, seam, end, leaf)
        return self._join(text, start, seam, end, left, right)

    def _join(self, text: str, start: int, seam: int, end: int, left: list[int], right: list[int]) -> list[int]:
        low, high = self._window(text, start, seam, end)
        keep = self._tokens_over(reversed(left), text[low:seam])
        skip = self._tokens_over(right, text[seam:high])
        return left[: len(left) - keep] + self._encoding.encode_ordinary(text[low:high]) + right[skip:]

    @staticmethod
    def _window(text: str, start: int, seam: int, end: int) -> tuple[int, int]:
        """The smallest widened window whose edges are certain match ends."""
        low, high, reach = start, end, SEAM
        while seam - reach > start:
            found = [m.start() for m in MATCH_END.finditer(text, seam - reach, seam)]
            if found:
                low = found[-1]
                break
            reach *= 2
        reach = SEAM
        while seam + reach < end:
            found = MATCH_END.search(text, seam + 1, seam + reach)
            if found:
                high = found.start()
                break
            reach *= 2
        return low, high

    def _tokens_over(self, ids, text: str) -> int:
        """How many of ``ids``, in order, make up the bytes of ``text``."""
        left, count = len(text.encode("utf-8")), 0
        for token in ids:
            if left <= 0:
                break
            left -= len(self._token[token])
            count += 1
        return count

    def decode(self, ids, leaf: int = LEAF) -> bytes:
        if len(ids) <= max(leaf, 1):
            return b"".join(map(self._token.__getitem__, ids))
        half = len(ids) // 2
        return self.decode(ids[:half], leaf) + self.decode(ids[half:], leaf)


@lru_cache(maxsize=2)
def _codec(rank_lines: bytes) -> ByteBpe:
    return ByteBpe(rank_lines)


def load_ranks(spark: SparkSession, path: str) -> Broadcast:
    """The rank file (about a megabyte), sent once to every executor."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _in_portions(values: Iterator[pa.Array], code: Callable[[Any], dict], kind: pa.DataType) -> Iterator[pa.Array]:
    """``code`` of each value in order, in arrays of about ``PORTION`` bytes.

    So a Python worker never holds the results of a whole Arrow batch."""
    for batch in values:
        rows, size = [], 0
        for value in batch:
            rows.append(code(value.as_py()))
            size += sum(len(part) for part in rows[-1].values() if isinstance(part, bytes))
            if size >= PORTION:
                yield pa.array(rows, kind)
                rows, size = [], 0
        yield pa.array(rows, kind)


def encode_text(text: Column, ranks: Broadcast) -> Column:
    """A struct (n_tokens, ids) per text; ``ids`` holds the token ids as
    little-endian unsigned 32-bit integers.  A null text encodes like an empty one."""

    @F.arrow_udf("n_tokens long, ids binary")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(ranks.value)

        def code(text: str | None) -> dict:
            ids = codec.encode(text or "")
            return {"n_tokens": len(ids), "ids": np.array(ids, dtype="<u4").tobytes()}

        return _in_portions(texts, code, CODE)

    return encode(text)


def round_trip(text: Column, ranks: Broadcast) -> Column:
    """Like :func:`encode_text`, with ``decoded``, the bytes that the ids stand for.

    Encoding and decoding share a Python worker, which takes half the memory of two."""

    @F.arrow_udf("n_tokens long, ids binary, decoded binary")
    def both(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(ranks.value)

        def code(text: str | None) -> dict:
            ids = codec.encode(text or "")
            return {"n_tokens": len(ids), "ids": np.array(ids, dtype="<u4").tobytes(), "decoded": codec.decode(ids)}

        return _in_portions(texts, code, pa.struct([*CODE, ("decoded", pa.binary())]))

    return both(text)


def decode_ids(ids: Column, ranks: Broadcast) -> Column:
    """The bytes that ``ids`` (as ``encode_text`` gives them) stand for; null gives none."""

    @F.pandas_udf("binary")
    def decode(column: pd.Series) -> pd.Series:
        codec = _codec(ranks.value)
        return pd.Series([codec.decode(np.frombuffer(i or b"", dtype="<u4").tolist()) for i in column], dtype=object)

    return decode(ids)
