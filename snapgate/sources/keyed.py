"""Tables of keyed rows that are updated bucket by bucket.

Rows lie in buckets by a hash of their key.  An index names each bucket's files;
it is a versioned table of one row per bucket.  An update reads and writes only
the buckets whose keys it brings, then commits a new index that keeps the files
of all others.  So a small batch costs a small write however large the table is,
a stopped update changes nothing, and one that brings nothing new writes no rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapgate.functions.canonical import comparable_rows, hash_of_row
from snapgate.sources.versioned import VersionedTable

BUCKETS = 64
INDEX = "bucket int, path string"


class KeyedTable:
    """``keys`` are columns of the rows; ``schema`` is that of the rows.

    The number of buckets is fixed by the table's first update."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: T.StructType, buckets: int = BUCKETS):
        self.spark, self.path, self.keys, self.schema = spark, path.rstrip("/"), keys, schema
        self.index = VersionedTable(spark, f"{self.path}/index")
        self.buckets = self.index.properties().get("buckets", buckets)

    def properties(self) -> dict:
        return self.index.properties()

    def bucket_paths(self) -> dict[int, str]:
        """The folder of each bucket that has rows."""
        stored = self.index.read()
        return {} if stored is None else {row["bucket"]: row["path"] for row in stored.collect()}

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        return self._read(sorted(self.bucket_paths().values()))

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int"))

    def _buckets_of(self, rows: DataFrame) -> list[int]:
        return [row[0] for row in self._with_bucket(rows.select(*self.keys)).select("bucket").distinct().collect()]

    def rows_like(self, rows: DataFrame) -> DataFrame:
        """The stored rows whose keys occur in ``rows``; other buckets are not read."""
        paths = self.bucket_paths()
        return self._read([paths[b] for b in self._buckets_of(rows) if b in paths]).join(
            rows.select(*self.keys).distinct(), self.keys, "left_semi"
        )

    def update(self, batch: DataFrame, merge: Callable[[DataFrame], DataFrame], properties: dict | None = None) -> int:
        """Replace the buckets that ``batch`` has keys of by ``merge(their stored
        rows)``, which may only add, change or drop rows of these keys.  Returns
        how many buckets were written; unchanged ones keep their files."""
        paths, touched = self.bucket_paths(), self._buckets_of(batch)
        old = self._read([paths[b] for b in touched if b in paths])
        new = merge(old).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema]).checkpoint()
        changed = self._changed(old, new)
        if changed:
            folder = f"{self.path}/data/{uuid.uuid4().hex}"
            # Dealt by row within a bucket, so that a key with many rows is written by many tasks.
            dealt = self._with_bucket(new).filter(F.col("bucket").isin(changed)).withColumn("part", F.xxhash64(*new.columns))
            dealt.repartitionByRange("bucket", "part").drop("part").write.partitionBy("bucket").parquet(folder)
            full = {row[0] for row in self._with_bucket(new).select("bucket").distinct().collect()}
            paths |= {b: f"{folder}/bucket={b}" for b in changed}
            paths = {b: path for b, path in paths.items() if b not in changed or b in full}
        self.index.write(self.spark.createDataFrame(sorted(paths.items()), INDEX).coalesce(1), (properties or {}) | {"buckets": self.buckets})
        return len(changed)

    def _changed(self, old: DataFrame, new: DataFrame) -> list[int]:
        """Buckets whose rows differ, by the sums of their hashes."""
        sides = []
        for rows, sign in ((old, 1), (new, -1)):
            placed = self._with_bucket(rows)
            plain = comparable_rows(placed)
            hashes = [hash_of_row(plain, tag).cast("decimal(38,0)") * sign for tag in (1, 2)]
            sides.append(plain.select(F.col(plain.columns[-1]).alias("bucket"), F.lit(sign).alias("n"), hashes[0].alias("a"), hashes[1].alias("b")))
        sums = sides[0].unionByName(sides[1]).groupBy("bucket").agg(*[F.sum(c).alias(c) for c in ("n", "a", "b")])
        return [row["bucket"] for row in sums.filter("n <> 0 OR a <> 0 OR b <> 0").select("bucket").collect()]
