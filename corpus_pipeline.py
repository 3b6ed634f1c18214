"""The training-corpus pipeline: filter, deduplicate, decontaminate, mix and shard the documents.

Each stage takes ``(spark, docs, tables_dir)``, works on all that the one before
kept, and returns documents with the same columns; the last adds the shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hindcast.llm.curriculum import mix_sources
from hindcast.llm.decontamination import drop_contaminated
from hindcast.llm.near_duplicates import drop_near_duplicates
from hindcast.llm.quality import keep_good
from hindcast.llm.shard_tree import even_tree, place
from hindcast.session import new_work_dir
from hindcast.sources.tables import table_path


def quality_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that fail the quality rules."""
    return keep_good(docs)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def benchmark_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that contain benchmark items."""
    return drop_contaminated(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def mixing_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights, in training order."""
    return mix_sources(docs)


def sharding_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the region, rack and shard of every document."""
    return place(docs, even_tree(40))


STAGES = [
    ("quality rules", quality_stage),
    ("near duplicates", near_duplicate_stage),
    ("benchmark decontamination", benchmark_stage),
    ("source mixing", mixing_stage),
    ("sharding", sharding_stage),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, storing each stage's result in the shared folder."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
