"""Corpus jobs over a folder of Parquet tables: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hindcast.llm import archives, curriculum, decontamination, near_duplicates, packing, personal_data, quality
from hindcast.llm import repeated_passages, shard_tree, token_counts, whitening
from hindcast.session import new_work_dir
from hindcast.sources.tables import table_path

CONTEXT_TOKENS = 2048
SHARDS = 40


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def documents_by_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and whether it is longer than the training context."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = token_counts.count_tokens(_table(spark, tables_dir, "documents"), vocabulary)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives, give every record its own member, and report what the archives hold."""
    folder = new_work_dir(spark, "archives")
    archives.write_archives(_table(spark, tables_dir, "pages"), f"{folder}/streams")
    archives.normalise_archives(spark, f"{folder}/streams", f"{folder}/records")
    held = archives.read_archives(spark, f"{folder}/records", payloads=False)
    return held.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents contain benchmark items."""
    return decontamination.contaminated_windows(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, and its shard once one more is added."""
    manifest = shard_tree.shard_manifest(_table(spark, tables_dir, "documents"), shard_tree.even_tree(SHARDS))
    return manifest.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), width=4, percent=80)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is worth keeping."""
    report = quality.quality_report(_table(spark, tables_dir, "documents"))
    return report.select("doc_id", *quality.BASE, "base_failed", "kept", "distance")


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that occur earlier, as a digest."""
    cut = repeated_passages.remove_repeated_passages(_table(spark, tables_dir, "documents"), window=20)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def training_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the texts of all sources in training order; report how many words of every document the mix holds, and when."""
    docs = _table(spark, tables_dir, "documents")
    return curriculum.mix_report(docs, curriculum.mix_sources(docs, "training_time"), "training_time")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every document."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents"))
    counts = [f"n_{k}" for k in personal_data.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the tokens of every document go when all are packed into few training sequences."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(_table(spark, tables_dir, "documents"), vocabulary, CONTEXT_TOKENS)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(digests, CONTEXT_TOKENS)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 leading whitened components of every embedding; deviations beyond 64 bits are null."""
    white = whitening.whiten(_table(spark, tables_dir, "embeddings"), components=16)
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))
