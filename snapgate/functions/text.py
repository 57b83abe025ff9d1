"""String helpers as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space, tabs and newlines included
    (``trim`` only removes spaces)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def is_blank(col: Column) -> Column:
    """True when the value is null or the empty string."""
    return col.isNull() | (col == F.lit(""))


def file_stem(path: Column) -> Column:
    """File name of a path without folders and without its last extension."""
    name = F.regexp_extract(path, r"([^/\\]*)$", 1)
    return F.regexp_replace(name, r"(?<=.)\.[^.]*$", "")


def drop_first_token(col: Column, sep: str = "_") -> Column:
    """``'viewer_parks_rec'`` -> ``'parks_rec'``; a value without the separator gives ''."""
    return F.regexp_replace(col, f"^[^{sep}]*({sep}|$)", "")


def after_first(col: Column, marker: str) -> Column:
    """The part after the first occurrence of ``marker``; the whole value if absent."""
    pos = F.instr(col, marker)
    return F.when(pos > 0, col.substr(pos + F.lit(len(marker)), F.lit(1 << 30))).otherwise(col)
