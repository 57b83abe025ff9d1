"""Dotted version numbers compared as integers, missing parts as 0."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Geodatabase releases up to this version cannot hold 64-bit integer columns.
INT8_LAST_UNSUPPORTED = "10.9.0.2.8"


def version_parts(text: Column) -> Column:
    """'10.9.0.2' -> [10, 9, 0, 2]; parts that are not numbers become null."""
    return F.transform(F.split(text, r"\."), lambda p: p.try_cast("int"))


def version_leq(text: Column, pinned: str) -> Column:
    """True when the dotted version ``text`` is at or below ``pinned``."""
    pinned_parts = [int(p) for p in pinned.split(".")]
    parts = version_parts(text)
    width = F.greatest(F.size(parts), F.lit(len(pinned_parts)))

    def padded(arr: Column) -> Column:
        return F.concat(arr, F.array_repeat(F.lit(0), width - F.size(arr)))

    pinned_col = F.array(*[F.lit(p) for p in pinned_parts])
    return padded(parts) <= padded(pinned_col)


def first_word(text: Column) -> Column:
    return F.regexp_extract(text, r"^\s*(\S*)", 1)
