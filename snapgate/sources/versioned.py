"""Tables written as numbered versions, switched to only after verification.

A versioned table is a folder of ``v=00000001``, ``v=00000002``, ... Parquet
folders.  A version counts once its ``_COMMITTED`` marker exists; the marker is
written after the data is complete and checked, and may carry properties (such
as the last applied window of an incremental job).  Readers take the newest
committed version, so a writer stopped half-way never exposes a partial
table, and a rerun takes the next free number.

This assumes one writer per table at a time, as the publishing pass runs one
pass per registry.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder in whatever file system it names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(target) and files.getFileStatus(target).isDirectory()


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    # Hadoop file system access (works for any cluster file system).
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _version_path(self, version: int) -> str:
        return f"{self.path}/v={version:08d}"

    def _versions(self) -> list[int]:
        """The numbers of all version folders, committed or not, newest first."""
        fs, root = self._fs_path(self.path)
        if not fs.exists(root):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(root) if status.isDirectory()]
        return sorted((int(name[2:]) for name in names if name.startswith("v=")), reverse=True)

    def _is_committed(self, version: int) -> bool:
        fs, marker = self._fs_path(f"{self._version_path(version)}/{MARKER}")
        return fs.exists(marker)

    def current_version(self) -> int | None:
        return next(filter(self._is_committed, self._versions()), None)

    def read(self, version: int | None = None) -> DataFrame | None:
        version = self.current_version() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(self._version_path(version))

    def read_versions(self, versions: list[int]) -> DataFrame:
        """The rows of several versions, each with its number as ``v``."""
        return self.spark.read.option("basePath", self.path).parquet(*map(self._version_path, versions))

    def committed_versions(self) -> list[int]:
        """The numbers of all committed versions, newest first."""
        return list(filter(self._is_committed, self._versions()))

    def properties(self, version: int | None = None) -> dict:
        version = self.current_version() if version is None else version
        if version is None:
            return {}
        fs, marker = self._fs_path(f"{self._version_path(version)}/{MARKER}")
        stream = fs.open(marker)
        try:
            jvm = self.spark.sparkContext._jvm
            text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text) if text else {}

    def write(self, df: DataFrame, properties: dict | None = None, expected_rows: int | None = None) -> int:
        """Write ``df`` as the next version, check it, then commit it."""
        version = max(self._versions(), default=0) + 1
        path = self._version_path(version)
        df.write.parquet(path)
        if expected_rows is not None:
            written = self.spark.read.parquet(path).count()
            if written != expected_rows:
                raise RuntimeError(f"{path}: wrote {written} rows, expected {expected_rows}; not committed")
        self._commit(path, properties or {})
        return version

    def _commit(self, path: str, properties: dict) -> None:
        # The marker appears with its content complete: written aside, then renamed.
        fs, marker = self._fs_path(f"{path}/{MARKER}")
        _, draft = self._fs_path(f"{path}/_draft{MARKER}")
        out = fs.create(draft, True)
        try:
            out.write(bytearray(json.dumps(properties, sort_keys=True).encode("utf-8")))
        finally:
            out.close()
        if not fs.rename(draft, marker):
            raise RuntimeError(f"{path}: could not commit")
