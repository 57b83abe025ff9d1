"""Published tables in the order of their index fields, with a block index.

Every dataset names its own index fields, yet all tables are sorted in one pass:
a row's key is an array with one entry per index field, built so that arrays of
any table compare as the fields do.  Rows are range-partitioned by table and key,
so a large table spreads over many tasks, and cut into blocks of equal size.  The
block index holds each block's first and last key; a lookup reads it first and
then only the blocks that can hold the wanted values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapgate.functions.text import strip_ws
from snapgate.operators.catalog import listed_tables
from snapgate.operators.snapshots import DATA_COLUMN_NAMES
from snapgate.sizing import bounded_broadcast, broadcast_within
from snapgate.sources.tables import DATA_COLUMNS

BLOCK_ROWS = 100
DATASET = ["account", "table_name"]
PART_BITS = 33  # monotonically_increasing_id keeps the partition above these bits


def _entry(value: Column, kind: T.DataType) -> Column:
    """A value as an entry of a key: entries of one field order as its values do, nulls last."""
    whole, real, text, raw = (F.lit(None).cast(t) for t in ("long", "double", "string", "binary"))
    if isinstance(kind, (T.LongType, T.IntegerType, T.BooleanType)):
        whole = value.cast("long")
    elif isinstance(kind, T.DoubleType):
        real = F.when(value == 0, F.lit(0.0)).otherwise(value)
    elif isinstance(kind, T.BinaryType):
        raw = value
    else:
        text = value.cast("string")  # wall times order as their text does
    written = F.hex(value) if isinstance(kind, T.BinaryType) else value.cast("string")
    return F.struct(
        value.isNull().alias("missing"), whole.alias("whole"), real.alias("real"), text.alias("text"), raw.alias("raw"), written.alias("written")
    )


def index_columns(active: DataFrame, table_listing: DataFrame, column_listing: DataFrame) -> DataFrame:
    """(account, table_name, viewer_schema, fields): the usable index fields of each
    dataset whose published table exists; datasets without any are left out."""
    published = active.join(
        listed_tables(table_listing).withColumnRenamed("table_schema", "viewer_schema"), ["viewer_schema", "table_name"], "left_semi"
    )
    listed = column_listing.groupBy(F.col("table_schema").alias("viewer_schema"), "table_name").agg(F.collect_set("column_name").alias("listed"))
    written = F.array_distinct(F.transform(F.split("index_fields", ","), strip_ws))
    known = F.array(*[F.lit(name) for name in DATA_COLUMN_NAMES])
    usable = F.filter(written, lambda name: F.array_contains(known, name) & F.array_contains("listed", name))
    return published.join(listed, ["viewer_schema", "table_name"]).select(*DATASET, "viewer_schema", usable.alias("fields")).filter("size(fields) > 0")


def write_indexed(
    spark: SparkSession, fields: DataFrame, published_rows: DataFrame, registry_rows: int, folder: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Write the tables of :func:`index_columns` to ``<folder>/rows`` in index order
    and their block index to ``<folder>/blocks``; returns the block index.

    ``folder`` must be new.  Rows that tie in all index fields are ordered by
    their content, so the order in which rows arrive changes nothing."""
    tables = broadcast_within(fields.withColumnRenamed("viewer_schema", "table_schema"), registry_rows)
    entries = F.create_map(*[x for name, kind in DATA_COLUMNS for x in (F.lit(name), _entry(F.col(name), kind))])
    keyed = published_rows.join(tables, ["table_schema", "table_name"]).select(
        *DATASET, F.transform("fields", lambda name: entries[name]).alias("key"), *DATA_COLUMN_NAMES
    )
    order = [*DATASET, "key", F.xxhash64(*DATA_COLUMN_NAMES)]
    ordered = keyed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    ordered.write.parquet(f"{folder}/ordered")
    ordered = spark.read.schema(ordered.schema).parquet(f"{folder}/ordered")

    # A row's rank is its place in its partition's run of the table, after the runs of earlier partitions.
    part = F.shiftright("at", PART_BITS)
    before = Window.partitionBy(*DATASET).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (
        ordered.groupBy(*DATASET, part.alias("part"))
        .agg(F.min("at").alias("start"), F.count(F.lit(1)).alias("n"))
        .select(*DATASET, "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("start")).alias("shift"))
    )
    ranked = ordered.withColumn("part", part).join(bounded_broadcast(runs), [*DATASET, "part"])
    blocks = ranked.withColumn("block", F.expr(f"(at + shift) div {block_rows} + 1"))
    blocks.select(*DATASET, "block", "key", *DATA_COLUMN_NAMES).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    index = rows.groupBy(*DATASET, "block").agg(F.count(F.lit(1)).alias("row_count"), F.min("key").alias("first"), F.max("key").alias("last"))
    index.write.parquet(f"{folder}/blocks")
    return spark.read.schema(index.schema).parquet(f"{folder}/blocks")


def block_report(index: DataFrame) -> DataFrame:
    """The block index with its keys as text."""
    return index.select(*DATASET, "block", "row_count", F.col("first.written").alias("first_key"), F.col("last.written").alias("last_key"))


def lookup(spark: SparkSession, folder: str, account: str, table: str, *values) -> DataFrame:
    """The rows of an indexed table whose first index fields have these values.

    Only blocks whose keys span the values are read: rows lie in order, so the
    filter on ``block`` skips whole row groups."""
    mine = (F.col("account") == account) & (F.col("table_name") == table)
    kinds = {bool: T.BooleanType(), int: T.LongType(), float: T.DoubleType(), str: T.StringType(), bytes: T.BinaryType()}
    wanted = F.array(*[_entry(F.lit(v), kinds[type(v)]) for v in values])

    def head(key: str) -> Column:
        return F.slice(key, 1, len(values))

    index = spark.read.parquet(f"{folder}/blocks").filter(mine & (head("first") <= wanted) & (head("last") >= wanted))
    span = index.agg(F.min("block"), F.max("block")).first()
    rows = spark.read.parquet(f"{folder}/rows")
    return rows.filter(mine & F.col("block").between(F.lit(span[0]), F.lit(span[1])) & (head("key") == wanted)).select(*DATA_COLUMN_NAMES)
