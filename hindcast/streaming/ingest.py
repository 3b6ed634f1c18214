"""Loading saved payloads as they arrive, each exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hindcast.plans.ingest import quarantine_rows
from hindcast.schemas import HISTORY, HISTORY_COLUMNS, PAYLOADS
from hindcast.session import new_work_dir
from hindcast.sources.payloads import assess_payloads, outcome_rows
from hindcast.streaming.sinks import read_all, run_available, stream_table, write_batch


def ingest_incremental(
    spark: SparkSession,
    payload_folder: str,
    history_target: str,
    quarantine_target: str,
    checkpoint: str,
    name: str | None = None,
    max_files: int | None = None,
) -> None:
    """Load every payload file not yet loaded, then stop.

    Validation is per payload, so the stream is stateless: the checkpoint
    records which files each micro-batch read, and each batch writes its
    accepted rows and its quarantined payloads into its own batch partition.
    A restart resumes after the last committed batch; a batch that failed
    half-way is re-run and replaces its partial output.

    Bodies are parsed once: a batch first stores what became of its payloads,
    as typed rows, and both tables are written from those.  Parsed bodies are
    many times as large as the files and aren't kept.
    """
    source = stream_table(spark, payload_folder, PAYLOADS, name, max_files)

    def load(batch: DataFrame, batch_id: int) -> None:
        stored = f"{new_work_dir(spark, 'assessed-payloads')}/outcomes"
        outcome_rows(assess_payloads(batch)).write.parquet(stored)
        outcomes = spark.read.parquet(stored)
        write_batch(outcomes.where("reason is null").select(*HISTORY_COLUMNS), batch_id, history_target)
        write_batch(quarantine_rows(outcomes), batch_id, quarantine_target)

    run_available(source.writeStream.foreachBatch(load), checkpoint)


def read_loaded_history(spark: SparkSession, history_target: str) -> DataFrame:
    return read_all(spark, history_target, HISTORY).select(*HISTORY_COLUMNS)
