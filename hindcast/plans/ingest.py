"""Loading saved payloads into the history table, and maintaining stored relations.

All loads are all-or-nothing per payload: a payload failing any check adds
no rows and is listed in a quarantine table with its reason.  Loads append
without deduplicating (as the history is defined); ``reload_issue_days``
and ``upsert_latest_forecast`` are the idempotent alternatives.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hindcast.functions import local_date, month_start
from hindcast.plans.profiles import dedupe_history
from hindcast.plans.snapshots import LATEST_KEYS, TIEBREAK_COLUMNS, latest_forecast
from hindcast.operators.topn import latest_per_key
from hindcast.schemas import HISTORY, HISTORY_BY_ISSUE_DAY, HISTORY_COLUMNS, LATEST_BY_MONTH, LOADED_HISTORY
from hindcast.session import ensure_checkpoint_dir, new_work_dir
from hindcast.sources.payloads import accepted_rows, assess_payloads
from hindcast.sources.runlog import pending_payloads
from hindcast.sources.tables import (
    read_relation,
    relation_exists,
    sink_append,
    sink_overwrite,
    sink_overwrite_partitions,
)


@dataclass(frozen=True)
class LoadResult:
    rows_written: int
    rejected: int


def quarantine_rows(assessed: DataFrame) -> DataFrame:
    """Rejected payloads with their reason: what a load writes to its quarantine table."""
    return assessed.where(F.col("reason").isNotNull()).select(
        "payload_id",
        "source_path",
        "pulled_at",
        "reason",
        F.col("record_index").cast("int").alias("record_index"),
    )


def ingest_snapshot(payloads: DataFrame, history_target: str, quarantine_target: str) -> LoadResult:
    """Validate, flatten and stamp saved payloads, then append the accepted rows to history.

    The parsed records and verdicts (without the raw bodies) are kept for the
    second write, so the append and the quarantine list share one parse; a
    lost executor's share is recomputed from the payloads.
    """
    assessed = _kept(assess_payloads(payloads))
    try:
        rows = accepted_rows(assessed).select(*HISTORY_COLUMNS)
        written = sink_append(rows, history_target)
        rejected = sink_append(quarantine_rows(assessed), quarantine_target)
    finally:
        assessed.unpersist()
    return LoadResult(written, rejected)


def _kept(assessed: DataFrame) -> DataFrame:
    return assessed.drop("body").persist(StorageLevel.MEMORY_AND_DISK)


def ingest_reconciliation(payloads: DataFrame, history: DataFrame) -> DataFrame:
    """Per accepted payload: how many of its records the history holds (by id, date and pull instant)."""
    rows = accepted_rows(assess_payloads(payloads), keep_empty=True).select(
        "payload_id", "pulled_at", "record_index", "location_id", "forecast_date", "ingested_at"
    )
    keys = history.select("location_id", "forecast_date", "ingested_at").distinct().withColumn(
        "_found", F.lit(True)
    )
    found = rows.join(keys, ["location_id", "forecast_date", "ingested_at"], "left")
    per_payload = found.groupBy("payload_id", "pulled_at").agg(
        F.count("record_index").alias("records"), F.count_if(F.col("_found")).alias("loaded_records")
    )
    missing = F.col("records") - F.col("loaded_records")
    return per_payload.select("*", missing.alias("missing_records"), (missing == 0).alias("complete"))


def resume_ingest(
    payloads: DataFrame,
    load_runs: DataFrame,
    history_target: str,
    runs_target: str,
    quarantine_target: str,
) -> LoadResult:
    """Load every payload with no succeeded attempt, and log one new attempt for each.

    New run ids continue above the largest logged id.  Running it again with
    the new attempts included in ``load_runs`` adds no rows: loaded payloads
    now have a succeeded attempt, and rejected ones are rejected again.

    Each row is stored with its ``payload_id``.  If a run stops after the rows
    were appended but before the attempts were logged, the next one finds the
    payloads in the table and only logs them.  A named history table must
    have that column.
    """
    pending = pending_payloads(payloads, load_runs)
    assessed = _kept(assess_payloads(pending))
    try:
        missing = assessed
        if relation_exists(payloads.sparkSession, history_target):
            held = read_relation(payloads.sparkSession, history_target, LOADED_HISTORY).select("payload_id").distinct()
            missing = assessed.join(held, "payload_id", "left_anti")
        rows = accepted_rows(missing).select(*HISTORY_COLUMNS, "payload_id")
        written = sink_append(rows, history_target)
        rejected = sink_append(quarantine_rows(assessed), quarantine_target)
        _log_attempts(assessed, load_runs, runs_target)
    finally:
        assessed.unpersist()
    return LoadResult(written, rejected)


def _log_attempts(assessed: DataFrame, load_runs: DataFrame, runs_target: str) -> None:
    base = load_runs.agg(F.coalesce(F.max("run_id"), F.lit(0)).alias("m")).first()["m"]
    now = F.current_timestamp()
    attempts = assessed.select(
        (F.lit(base + 1) + F.monotonically_increasing_id()).alias("run_id"),
        "payload_id",
        now.alias("started_at"),
        now.alias("finished_at"),
        F.when(F.col("reason").isNull(), "succeeded").otherwise("failed").alias("status"),
        F.when(F.col("reason").isNotNull(), F.concat(F.lit("rejected: "), F.col("reason"))).alias(
            "error_message"
        ),
    )
    sink_append(attempts, runs_target)


def store_history_by_issue_day(history: DataFrame, target: str) -> int:
    """Write history partitioned by its local issue day (the unit of idempotent reloads)."""
    return sink_overwrite(history.withColumn("issue_date", local_date("ingested_at")), target, ("issue_date",))


def reload_issue_days(batch: DataFrame, target: str) -> int:
    """Replace exactly the issue days the batch touches with the batch's rows.

    Dynamic partition overwrite on ``issue_date``: other days keep their
    rows (repeats included) and applying the same batch twice gives the same
    table.  The batch must hold every pull of each issue day it touches.
    """
    return sink_overwrite_partitions(
        batch.select(*HISTORY_COLUMNS).withColumn("issue_date", local_date("ingested_at")),
        target,
        ("issue_date",),
    )


def read_history_by_issue_day(spark: SparkSession, target: str) -> DataFrame:
    return read_relation(spark, target, HISTORY_BY_ISSUE_DAY).select(*HISTORY_COLUMNS)


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("target_month", month_start("forecast_date"))


def store_latest_forecast(history: DataFrame, target: str) -> int:
    """Write latest_forecast as a stored table, partitioned by target month for merging."""
    return sink_overwrite(_with_month(latest_forecast(history)), target, ("target_month",))


def _in_months(months: list[dt.date | None]) -> Column:
    """Rows of these target months, as a condition that prunes partitions."""
    touched = F.col("target_month").isin([m for m in months if m is not None])
    return touched | F.col("target_month").isNull() if None in months else touched


def upsert_latest_forecast(spark: SparkSession, batch: DataFrame, target: str) -> int:
    """Merge a batch of history rows into the stored latest-forecast table by key.

    A batch row replaces the stored row of its (location_id, forecast_date)
    when it was pulled later; new keys are inserted.  Only the target-month
    partitions the batch touches are read, merged and rewritten; their list is
    as short as the calendar.  The batch is materialised once, and the merge
    again before the rewrite, so the table is never read and overwritten by
    the same plan.  Re-running a batch changes nothing.
    """
    ensure_checkpoint_dir(spark)
    stored = read_relation(spark, target, LATEST_BY_MONTH)
    incoming = _with_month(batch.select(*HISTORY_COLUMNS)).checkpoint()
    months = [row["target_month"] for row in incoming.select("target_month").distinct().collect()]
    current = stored.where(_in_months(months))
    merged = latest_per_key(current.unionByName(incoming), LATEST_KEYS, "ingested_at", TIEBREAK_COLUMNS)
    merged = merged.checkpoint()
    return sink_overwrite_partitions(merged, target, ("target_month",))


def read_latest_table(spark: SparkSession, target: str) -> DataFrame:
    return read_relation(spark, target, LATEST_BY_MONTH).select(*HISTORY_COLUMNS)


def replace_with_deduplicated(spark: SparkSession, target: str) -> int:
    """Rewrite a stored history table without exact repeated rows.

    The new rows are stored whole as a table in the shared folder before the
    old ones are replaced by them.  If the replacement fails, the error names
    that table, and nothing is lost.
    """
    copy = f"{new_work_dir(spark, 'deduplicated-history')}/forecast_history"
    sink_overwrite(dedupe_history(read_relation(spark, target, HISTORY)), copy)
    try:
        return sink_overwrite(read_relation(spark, copy, HISTORY), target)
    except Exception as err:
        raise RuntimeError(f"{target} was not replaced; its deduplicated rows are in {copy}") from err
