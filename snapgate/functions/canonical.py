"""Values of any type in a form that can be grouped, joined and hashed by meaning.

The form is built by walking the type, so columns nested to any depth compare
like plain ones: null equals null, NaN equals NaN, -0.0 equals 0.0, the order of
array elements counts and that of map entries does not.  Text and bytes compare
exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def comparable(value: Column, kind: T.DataType) -> Column:
    """``value`` with maps as arrays of entries in the order of their keys and zeros without a sign."""
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        return F.when(value == 0, F.lit(0).cast(kind)).otherwise(value)
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda item: comparable(item, kind.elementType))
    if isinstance(kind, T.MapType):
        entry = T.StructType([T.StructField("key", kind.keyType), T.StructField("value", kind.valueType)])
        return F.array_sort(F.transform(F.map_entries(value), lambda item: comparable(item, entry)))
    if isinstance(kind, T.StructType) and kind.fields:
        fields = [comparable(value.getField(f.name), f.dataType).alias(f"f{i}") for i, f in enumerate(kind.fields)]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value


def _marked(value: Column, kind: T.DataType) -> Column:
    """A comparable value with what hashing passes over: where nulls stand and how long arrays are."""
    if isinstance(kind, T.ArrayType):
        return F.struct(F.coalesce(F.size(value), F.lit(-1)), F.transform(value, lambda item: _marked(item, kind.elementType)))
    if isinstance(kind, T.StructType) and kind.fields:
        return F.struct(value.isNull(), *[_marked(value.getField(f.name), f.dataType) for f in kind.fields])
    return F.struct(value.isNull(), value)


def comparable_rows(df: DataFrame) -> DataFrame:
    """The rows of ``df`` in comparable form, columns named ``c0``, ``c1``, ... in their order."""
    names = [f"`{field.name.replace('`', '``')}`" for field in df.schema.fields]
    return df.select(*[comparable(F.col(n), f.dataType).alias(f"c{i}") for i, (n, f) in enumerate(zip(names, df.schema.fields))])


def hash_of_row(rows: DataFrame, tag: int) -> Column:
    """A 64-bit hash of each row of ``comparable_rows``; different tags give independent hashes."""
    return F.xxhash64(F.lit(tag), *[_marked(F.col(f.name), f.dataType) for f in rows.schema.fields])
