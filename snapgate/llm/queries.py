"""One entry point per corpus job over a folder of tables.

``tables_dir`` holds ``documents``, ``embeddings``, ``pages``,
``benchmark`` and ``conversations`` as Parquet; ``tokenizers`` is the folder with the tokenizer
files and defaults to the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgate.llm import (
    bpe,
    clustering,
    decontamination,
    language,
    mixing,
    quality,
    sharding,
    shingle_join,
    token_store,
    vectors,
    warc,
    whitening,
)
from snapgate.llm.ordering import with_total_before
from snapgate.session import scratch_folder

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_BPE = "word_bpe_49k.json"
WORD_BPE_END = 2


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer_file(tokenizers: str | None, name: str) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def mix_sources(spark: SparkSession, tables_dir: str, weights: dict | None = None) -> DataFrame:
    """The place of every document in a mixture of the sources: doc_id, source, slot."""
    return mixing.mix(_table(spark, tables_dir, "documents").select("doc_id", "source"), weights=weights)


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    measured = quality.measure(_table(spark, tables_dir, "documents").select("doc_id", "source", "text")).drop("text")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate"]
    return quality.judge(measured).select("doc_id", *[f"{quality.MEASURES}.{name}" for name in names])


def encode_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Byte-level BPE ids of every document and the bytes they decode to, as digests."""
    ranks = bpe.load_ranks(spark, _tokenizer_file(tokenizers, BYTE_RANKS))
    docs = _table(spark, tables_dir, "documents").select("doc_id", bpe.round_trip(F.col("text"), ranks).alias("code"))
    return docs.select(
        "doc_id",
        "code.n_tokens",
        F.sha2("code.ids", 256).alias("ids_sha256"),
        F.sha2("code.decoded", 256).alias("decoded_sha256"),
    )


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labelled = docs.filter(~F.coalesce(held_out, F.lit(False))).select(F.col("doc_id").alias("key"), "text", "lang")
    found = language.language_of(F.col("text"), language.train(labelled), docs)
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def archive_pages(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Writes every page to WARC archives and returns the records read back from them."""
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    pages = warc.with_revisits(_table(spark, tables_dir, "pages").select("page_id", "url", payload.alias("payload")))
    records = pages.selectExpr(
        "cast(page_id AS string) AS record_id", "url AS uri", "cast(refers_to AS string) AS refers_to", "payload"
    )
    archives = warc.write_archives(records, folder or scratch_folder(spark, "warc"))
    return warc.read_archives(archives, payloads=False).select(
        F.expr("try_cast(record_id AS bigint)").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
        "digest_ok",
    )


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """The shard and slot of every document in Hilbert order of language, source and size."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return sharding.shard_by_curve(docs, ["lang", "source", "size"], ["text_crc32", "doc_id"], shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "lang",
        "source",
    )


def store_tokens(
    spark: SparkSession, tables_dir: str, tokenizers: str | None = None, folder: str | None = None
) -> DataFrame:
    """Writes every document's token ids and returns place, length and checksum read from the files."""
    folder = folder or scratch_folder(spark, "tokens")
    tokenizer = token_store.load_tokenizer(spark, _tokenizer_file(tokenizers, WORD_BPE))
    token_store.write_tokens(_table(spark, tables_dir, "documents"), folder, tokenizer, WORD_BPE_END)
    stored = spark.read.parquet(folder)
    rows = stored.select("doc_id", "n_tokens", token_store.ids_crc32(F.col("tokens")).alias("ids_crc32"))
    return with_total_before(rows, ["doc_id", "ids_crc32"], "n_tokens", "start").select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicate documents that every document belongs to."""
    found = shingle_join.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id")


def link_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, component and verdict of every vector among all embeddings."""
    return vectors.link_vectors(_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's place on the first eight whitened components of all embeddings."""
    found = whitening.whiten(_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding after five rounds of k-means with 40 centroids."""
    found = clustering.cluster_vectors(_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far every document repeats passages of benchmark items, and of which ones."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, _table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct("matches.item_id"))
    return found.withColumn("items", items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
