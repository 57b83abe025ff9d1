"""Comparison of tables of any columns, nested ones included, on small invented rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from snapgate.operators.any_schema import compare_table, compare_tables

NAN = float("nan")
SCHEMA = """id int, tags array<double>, counts map<string, struct<n: double, at: timestamp>>,
 place struct<name: string, points: array<struct<x: double, y: double>>>, price decimal(10,2), raw binary, `odd name` string"""
NOON = dt.datetime(2026, 5, 1, 12)


def _row(i=1, tags=(1.0, None, NAN), counts=(("b", (0.0, NOON)), ("a", (None, None))), points=((0.0, NAN),), price="1.50", raw=b"\x00", name="é"):
    return (i, list(tags) if tags is not None else None, dict(counts), ("here", list(points)), Decimal(price), bytearray(raw), name)


def _counts(spark, source, target, schema=SCHEMA, **options):
    row = compare_table(spark.createDataFrame(source, schema), spark.createDataFrame(target, schema), **options).first()
    return tuple(row)


def test_equal_by_meaning(spark):
    same = _row(counts=(("a", (None, None)), ("b", (-0.0, NOON))), points=((-0.0, NAN),))
    assert _counts(spark, [_row(), _row(2, tags=None)], [_row(2, tags=None), same]) == (2, 2, 0, 0)


def test_each_difference_counts(spark):
    changed = [
        _row(tags=(None, 1.0, NAN)),  # the order of elements
        _row(tags=(1.0, NAN)),
        _row(tags=None),
        _row(tags=()),
        _row(counts=(("b", (0.0, NOON)),)),
        _row(counts=(("b", (None, None)), ("a", (0.0, NOON)))),  # values of other keys
        _row(points=((NAN, 0.0),)),
        _row(price="1.51"),
        _row(raw=b"\x00\x00"),
        _row(name="é"),  # another spelling of the same letter
        _row(name=None),
    ]
    for other in changed:
        assert _counts(spark, [_row()], [other]) == (1, 1, 1, 1), other
    assert _counts(spark, changed, changed[::-1]) == (len(changed), len(changed), 0, 0)


def test_rows_are_multisets(spark):
    rows = [(1, "a")] * 3 + [(2, None)] * 2 + [(None, "a")]
    other = [(1, "a")] * 1 + [(2, None)] * 4 + [("a", None)][:0]
    assert _counts(spark, rows, other, "k int, v string") == (6, 5, 3, 2)
    assert _counts(spark, rows, other, "k int, v string", buckets=1) == (6, 5, 3, 2)
    assert _counts(spark, rows, [], "k int, v string") == (6, 0, 6, 0)
    assert _counts(spark, [], [], "k int, v string") == (0, 0, 0, 0)


def test_columns_match_by_name(spark):
    source = spark.createDataFrame([(1, "a", None), (2, "b", 5)], "k int, v string, extra int")
    target = source.select("v", "k")
    assert tuple(compare_table(source, target).first()) == (2, 2, 1, 1)


def test_nulls_that_change_places_are_found_in_every_bucket_size(spark):
    source = spark.range(2000).select(F.when(F.col("id") % 2 == 0, F.col("id")).alias("a"), F.when(F.col("id") % 2 == 1, F.col("id")).alias("b"))
    target = source.select(F.coalesce("a", "b").alias("a"), F.lit(None).cast("long").alias("b"))
    found = compare_tables({"moved": (source, target), "same": (source, source.orderBy("b"))}).collect()
    assert [tuple(r) for r in found] == [("moved", 2000, 2000, 1000, 1000, True), ("same", 2000, 2000, 0, 0, False)]
