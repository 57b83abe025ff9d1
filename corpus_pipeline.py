"""The corpus pipeline: from raw documents to token ids.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; ``docs`` is
what the stage before kept.  All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapgate.llm import stages
from snapgate.session import scratch_folder

STAGES = [
    ("identify languages", stages.keep_languages),
    ("judge quality", stages.keep_quality),
    ("drop near duplicates", stages.keep_one_of_each),
    ("mix sources", stages.in_mixed_order),
    ("encode", stages.encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = scratch_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
