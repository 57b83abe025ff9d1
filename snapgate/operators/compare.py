"""Snapshot comparison for every compared dataset in one pass.

Each row of ``table_rows`` that belongs to a dataset's source or comparison
target is tagged with the dataset and its side, then all rows are grouped by
(dataset, compared columns) counting source copies ``k`` and target copies
``m``.  That single aggregation answers every comparison:

* one-way distinct difference (``source EXCEPT target``): groups with k > 0, m = 0;
* multiset difference both ways: sum of max(k - m, 0) and max(m - k, 0);
* the differing rows themselves: groups with k != m.

The grouping key is the whole row, so work spreads by row hash rather than by
dataset (a dataset holding a third of all rows spreads like any other), and
exact repeats collapse in the map-side partial aggregate before the shuffle.
The tagging join broadcasts the dataset lookup, whose size is bounded by the
registry.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapgate.functions.drift import band, drift_result, effective_pct
from snapgate.functions.rows import COMPARED_COLUMNS, canonical_json, normalized_double
from snapgate.sizing import broadcast_within

SOURCE, TARGET = "S", "T"


def column_masks(column_listing: DataFrame) -> DataFrame:
    """One row per table: ``has_<column>`` for each compared column it lists."""
    return (
        column_listing.filter(F.col("column_name").isin(*COMPARED_COLUMNS))
        .groupBy("table_schema", "table_name")
        .agg(*[F.max(F.col("column_name") == c).alias(f"has_{c}") for c in COMPARED_COLUMNS])
    )


def side_map(pairs: DataFrame, column_listing: DataFrame, include_self: bool = False) -> DataFrame:
    """Which physical tables feed which dataset side, with the source's column
    masks: (table_schema, table_name, account, dataset_table, side, has_*).

    Datasets compared with themselves are left out unless ``include_self``: both
    sides are the same rows, so they never differ."""
    if not include_self:
        pairs = pairs.filter(F.col("compare_schema") != F.col("account"))
    masks = column_masks(column_listing).withColumnRenamed("table_schema", "account")
    with_masks = pairs.join(masks, ["account", "table_name"], "left")
    mask_cols = [F.coalesce(f"has_{c}", F.lit(False)).alias(f"has_{c}") for c in COMPARED_COLUMNS]
    src = with_masks.select(
        F.col("account").alias("table_schema"),
        "table_name",
        "account",
        F.col("table_name").alias("dataset_table"),
        F.lit(SOURCE).alias("side"),
        *mask_cols,
    )
    tgt = with_masks.select(
        F.col("compare_schema").alias("table_schema"),
        "table_name",
        "account",
        F.col("table_name").alias("dataset_table"),
        F.lit(TARGET).alias("side"),
        *mask_cols,
    )
    return src.unionByName(tgt)


def tagged_rows(table_rows: DataFrame, sides: DataFrame, registry_rows: int, json_by_meaning: bool = False) -> DataFrame:
    """Rows of every compared table as (account, table_name, side, compared columns).

    ``registry_rows`` bounds the lookup: at most two sides per config."""
    lookup = broadcast_within(sides, 2 * registry_rows)
    rows = table_rows.select("table_schema", "table_name", *COMPARED_COLUMNS)
    joined = rows.join(lookup, ["table_schema", "table_name"])
    values = []
    for c in COMPARED_COLUMNS:
        value = canonical_json(F.col(c)) if (json_by_meaning and c == "props") else F.col(c)
        values.append(F.when(F.col(f"has_{c}"), value).alias(c))
    return joined.select("account", F.col("dataset_table").alias("table_name"), "side", *values)


def multiplicities(tagged: DataFrame) -> DataFrame:
    """(account, table_name, compared columns, k, m): copies of each distinct row
    on the source (k) and target (m) side."""
    return tagged.groupBy("account", "table_name", *COMPARED_COLUMNS).agg(
        F.sum(F.when(F.col("side") == SOURCE, 1).otherwise(0)).cast("long").alias("k"),
        F.sum(F.when(F.col("side") == TARGET, 1).otherwise(0)).cast("long").alias("m"),
    )


def _per_pair(pairs: DataFrame, per_dataset: DataFrame, defaults: dict) -> DataFrame:
    out = pairs.select("account", "table_name").join(per_dataset, ["account", "table_name"], "left")
    return out.fillna(defaults)


def content_diff(pairs: DataFrame, mult: DataFrame) -> DataFrame:
    """Distinct source rows equal to no target row, per compared dataset."""
    diff = (
        mult.filter((F.col("k") > 0) & (F.col("m") == 0))
        .groupBy("account", "table_name")
        .agg(F.count(F.lit(1)).alias("diff_rows"))
    )
    return _per_pair(pairs, diff, {"diff_rows": 0})


def content_diff_strict(pairs: DataFrame, mult: DataFrame) -> DataFrame:
    """Multiset difference both ways; changed exactly when the multisets differ."""
    sums = mult.groupBy("account", "table_name").agg(
        F.sum(F.greatest(F.col("k") - F.col("m"), F.lit(0))).alias("source_only"),
        F.sum(F.greatest(F.col("m") - F.col("k"), F.lit(0))).alias("target_only"),
    )
    out = _per_pair(pairs, sums, {"source_only": 0, "target_only": 0})
    return out.select(
        "account",
        "table_name",
        F.col("source_only").cast("long"),
        F.col("target_only").cast("long"),
        ((F.col("source_only") + F.col("target_only")) > 0).alias("changed"),
    )


def content_diff_rows(mult: DataFrame) -> DataFrame:
    """Each differing distinct row with its side and how many copies differ."""
    return mult.filter(F.col("k") != F.col("m")).select(
        "account",
        "table_name",
        F.when(F.col("k") > F.col("m"), F.lit("SOURCE_ONLY")).otherwise(F.lit("TARGET_ONLY")).alias("side"),
        F.abs(F.col("k") - F.col("m")).alias("copies"),
        *COMPARED_COLUMNS,
    )


def duplicate_rows(table_rows: DataFrame) -> DataFrame:
    """Tables holding repeated rows (compared columns), with distinct and repeated counts."""
    per_row = table_rows.groupBy("table_schema", "table_name", *COMPARED_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    return (
        per_row.groupBy("table_schema", "table_name")
        .agg(F.count(F.lit(1)).alias("distinct_rows"), F.sum("c").alias("total"))
        .withColumn("repeated_rows", (F.col("total") - F.col("distinct_rows")).cast("long"))
        .filter(F.col("repeated_rows") > 0)
        .select("table_schema", "table_name", "distinct_rows", "repeated_rows")
    )


def pair_counts(pairs: DataFrame, stats: DataFrame) -> DataFrame:
    """Adds source_rows, target_rows (0 when a listed table has no rows) and the
    source's high_water to compared pairs."""
    src = stats.select(
        F.col("table_schema").alias("account"),
        "table_name",
        F.col("row_count").alias("source_rows"),
        F.col("high_water"),
    )
    tgt = stats.select(
        F.col("table_schema").alias("compare_schema"), "table_name", F.col("row_count").alias("target_rows")
    )
    return (
        pairs.join(src, ["account", "table_name"], "left")
        .join(tgt, ["compare_schema", "table_name"], "left")
        .fillna({"source_rows": 0, "target_rows": 0})
    )


def rowcount_drift(counted: DataFrame, active: DataFrame) -> DataFrame:
    """Drift band per compared dataset whose target has rows and whose counts differ."""
    cfg = active.select("account", "table_name", "rowcount_difference_threshold")
    cand = counted.filter((F.col("target_rows") > 0) & (F.col("source_rows") != F.col("target_rows"))).join(
        cfg, ["account", "table_name"], "left"
    )
    pct = effective_pct(F.col("rowcount_difference_threshold"), F.col("source_rows"), F.col("target_rows"))
    cand = cand.withColumn("pct", pct)
    lower, upper = band(F.col("pct"), F.col("target_rows"))
    cand = cand.withColumns({"lower": lower, "upper": upper})
    return cand.select(
        "account",
        "table_name",
        F.col("source_rows").cast("long"),
        F.col("target_rows").cast("long"),
        "pct",
        "lower",
        "upper",
        drift_result(F.col("source_rows"), F.col("lower"), F.col("upper")).alias("result"),
    )


def change_verdict(counted: DataFrame, diff: DataFrame) -> DataFrame:
    """FIRST_LOAD, COUNT_CHANGED, CONTENT_CHANGED or UNCHANGED per compared
    dataset with a non-empty source.  ``diff`` holds content_diff for the pairs
    with equal counts (others may be absent)."""
    base = counted.filter(F.col("source_rows") > 0).join(
        diff.select("account", "table_name", "diff_rows"), ["account", "table_name"], "left"
    )
    reason = (
        F.when(F.col("compare_schema") == F.col("account"), F.lit("UNCHANGED"))
        .when(F.col("target_rows") == 0, F.lit("FIRST_LOAD"))
        .when(F.col("source_rows") != F.col("target_rows"), F.lit("COUNT_CHANGED"))
        .when(F.coalesce("diff_rows", F.lit(0)) > 0, F.lit("CONTENT_CHANGED"))
        .otherwise(F.lit("UNCHANGED"))
    )
    return base.select("account", "table_name", reason.alias("reason")).select(
        "account", "table_name", (F.col("reason") != "UNCHANGED").alias("changed"), "reason"
    )


def needs_content_check(counted: DataFrame) -> DataFrame:
    """Pairs whose counts are equal and non-zero and which are not self-compared:
    the only ones whose rows must be compared."""
    return counted.filter(
        (F.col("source_rows") > 0)
        & (F.col("source_rows") == F.col("target_rows"))
        & (F.col("compare_schema") != F.col("account"))
    ).select("account", "table_name", "compare_schema")


def changed_columns(pairs: DataFrame, column_listing: DataFrame, tagged: DataFrame) -> DataFrame:
    """How far each compared column of each dataset changed, taken by itself.

    One row per dataset and compared column its source lists: copies of values
    that only one side holds, and nulls on each side.  ``tagged`` holds both sides
    of every pair, datasets compared with themselves included.  Counting is by
    (column, value), so frequent values collapse before the shuffle."""
    keys = ["account", "table_name", "column_name"]
    texts = {c: F.col(c).cast("string") for c in COMPARED_COLUMNS}
    texts["shape"] = F.hex("shape")
    texts["amount"] = normalized_double(F.col("amount")).cast("string")
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), text.alias("value")) for c, text in texts.items()]))
    copies = [F.count(F.when(F.col("side") == side, 1)).alias(name) for side, name in ((SOURCE, "k"), (TARGET, "m"))]
    counts = (
        tagged.select("account", "table_name", "side", cells.alias("cell"))
        .groupBy("account", "table_name", "cell.column_name", "cell.value")
        .agg(*copies)
    )
    totals = counts.groupBy(*keys).agg(
        F.sum(F.greatest(F.col("k") - F.col("m"), F.lit(0))).alias("source_only"),
        F.sum(F.greatest(F.col("m") - F.col("k"), F.lit(0))).alias("target_only"),
        F.sum(F.when(F.col("value").isNull(), F.col("k")).otherwise(0)).alias("source_nulls"),
        F.sum(F.when(F.col("value").isNull(), F.col("m")).otherwise(0)).alias("target_nulls"),
    )
    listed = column_listing.filter(F.col("column_name").isin(*COMPARED_COLUMNS)).select(
        F.col("table_schema").alias("account"), "table_name", "column_name"
    )
    subject = pairs.select("account", "table_name").join(listed.distinct(), ["account", "table_name"])
    return subject.join(totals, keys, "left").fillna(0)


def double_loads(table_rows: DataFrame) -> DataFrame:
    """Tables that hold their whole content several times over.

    ``loads`` is the greatest common divisor of the copies of every distinct row.
    Only the distinct numbers of copies are gathered; a table of N rows has fewer
    than the square root of 2 N."""

    @F.pandas_udf("long")
    def common_divisor(copies: pd.Series) -> pd.Series:
        return copies.map(np.gcd.reduce)

    per_row = table_rows.groupBy("table_schema", "table_name", *COMPARED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_table = per_row.groupBy("table_schema", "table_name").agg(
        F.sum("copies").alias("row_count"), F.collect_set("copies").alias("copies")
    )
    return (
        per_table.withColumn("loads", common_divisor("copies"))
        .filter(F.col("loads") > 1)
        .select("table_schema", "table_name", "row_count", "loads", F.expr("row_count div loads").alias("single_rows"))
    )
