"""Comparing table rows.

Rows compare on the data columns except ``objectid`` and ``gdb_geomattr_data``
(the geodatabase fills those itself) and the storage row version.  Equality is
set equality: null equals null, NaN equals NaN, -0.0 equals 0.0, strings and
bytes compare exactly, and JSON compares as text unless asked otherwise.
Spark's grouping and join keys already normalise NaN and -0.0, so grouping on
these columns gives exactly this equality.
"""

from __future__ import annotations

import json
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Columns the comparison leaves out, as the geodatabase manages them.
IGNORED_COLUMNS = ("objectid", "gdb_geomattr_data")

# The compared data columns of table_rows, in table order.
COMPARED_COLUMNS = (
    "shape",
    "feature_id",
    "label",
    "category",
    "status_code",
    "amount",
    "is_active",
    "unit_count",
    "observed_at",
    "props",
)

JSON_COLUMNS = ("props",)
GEOMETRY_COLUMN = "shape"


def canonical_json(text: Column) -> Column:
    """JSON by meaning: objects with sorted keys and no white space, numbers by
    value.  A value that does not parse keeps its text, tagged apart so it can
    never equal a parsed value.  Runs as Arrow batches, because the built-in
    parsers keep how a number was written and accept text after the document."""

    @F.pandas_udf("string")
    def canonical(texts: pd.Series) -> pd.Series:
        return texts.map(json_by_meaning, na_action="ignore")

    return canonical(text)


def json_by_meaning(text: str) -> str:
    """The canonical form of one JSON text (``j:``), or the text itself (``t:``)."""
    try:
        return "j:" + _canonical(json.loads(text, parse_int=Decimal, parse_float=Decimal, parse_constant=_no_constant))
    except (ValueError, ArithmeticError, RecursionError):
        return "t:" + text


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _canonical(value: object) -> str:
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(key)}:{_canonical(value[key])}" for key in sorted(value)) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_canonical, value)) + "]"
    if isinstance(value, Decimal):
        sign, digits, exponent = value.as_tuple()
        written = "".join(map(str, digits)).lstrip("0")
        short = written.rstrip("0")
        return f"{'-' * sign}{short}e{exponent + len(written) - len(short)}" if short else "0"
    return json.dumps(value)


def normalized_double(col: Column) -> Column:
    """-0.0 as 0.0 so hashes agree with grouping (NaN already hashes alike)."""
    return F.when(col == F.lit(0.0), F.lit(0.0)).otherwise(col)


def row_hash(cols: list[str], seed_tag: str = "") -> Column:
    """64-bit hash of a row over ``cols`` that tells a null from a moved value:
    a bit mask of null columns is hashed along with the values."""
    mask = F.lit(0)
    for i, c in enumerate(cols):
        mask = mask + F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0))
    values = [normalized_double(F.col(c)) if c == "amount" else F.col(c) for c in cols]
    return F.xxhash64(F.lit(seed_tag), mask, *values)
