"""The stages of the corpus pipeline.

Each takes (spark, docs, tables_dir) with ``docs`` holding at least doc_id,
text, lang and source.  Filters keep every other column as it is, whatever its
name; empty input gives empty output.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgate.llm import bpe, language, mixing, quality, shingle_join
from snapgate.llm.ordering import settle, with_file_place
from snapgate.llm.queries import BYTE_RANKS
from snapgate.sizing import bounded_broadcast


NEEDED = ("doc_id", "text", "lang", "source")


def with_any_columns(stage: Callable) -> Callable:
    """The stage for tables with further columns, whose names could be those that operators add."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        plain = [name if name in NEEDED else f"further column {i}" for i, name in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*plain), tables_dir).toDF(*docs.columns)

    return run


@with_any_columns
def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents in no language that the labelled ones have: null texts and texts without a letter.

    Without any labelled document no language is known, and texts with a letter stay."""
    model = language.train(docs.select(F.col("doc_id").alias("key"), "text", "lang"))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language.language_of(F.col("text"), model, docs)
    return docs.withColumn("_found", found).filter(F.col("_found.lang") != language.UNDETERMINED).select(*docs.columns)


@with_any_columns
def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that fail a quality rule or come from a failing host."""
    return quality.judge(quality.measure(docs)).filter(f"{quality.MEASURES}.kept").select(*docs.columns)


@with_any_columns
def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: the one with the
    smallest id, and of several rows with that id one with the smallest text hash."""
    groups = settle(shingle_join.near_duplicates(docs).filter("component IS NOT NULL").select("doc_id", "text_key", "component"), "groups")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    ends = groups.groupBy("component").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first <> last")
    spare = (
        groups.join(bounded_broadcast(ends.select("component", "first")), "component")
        .filter(place != F.col("first"))
        .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    )
    kept = docs.join(
        bounded_broadcast(spare.distinct()),
        F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key")),
        "left_anti",
    )
    repeated = kept.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select(F.col("doc_id").alias("_id"))
    repeated = bounded_broadcast(repeated)
    same_id = F.col("doc_id").eqNullSafe(F.col("_id"))
    return kept.join(repeated, same_id, "left_anti").unionByName(
        kept.join(repeated, same_id, "left_semi").dropDuplicates(["doc_id", "text"])
    )


@with_any_columns
def in_mixed_order(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Puts all documents in the order of the mixture, within and across files."""
    return mixing.mix(docs, slot="_slot").repartitionByRange("_slot").sortWithinPartitions("_slot").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids: doc_id, source, n_tokens, ids, slot.

    ``docs`` is read from the files of the mixture; ``slot`` is the document's place in it.
    """
    ranks = bpe.load_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], BYTE_RANKS))
    code = bpe.encode_text(F.col("text"), ranks)
    placed = with_file_place(docs.select("doc_id", "source", "text"), "slot")
    return placed.select("doc_id", "source", code.alias("code"), "slot").select("doc_id", "source", "code.*", "slot")
