"""The loader's run log: what has been attempted for each saved payload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_runs(load_runs: DataFrame) -> DataFrame:
    """One row per run_id (log lines written twice are exact copies)."""
    return load_runs.dropDuplicates(["run_id"])


def load_run_status(payloads: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Per payload: attempts, the latest status, and whether it still needs loading."""
    runs = distinct_runs(load_runs).join(payloads.select("payload_id"), "payload_id", "left_semi")
    per_payload = runs.groupBy("payload_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("status", F.struct("started_at", "run_id")).alias("last_status"),
        F.bool_or(F.col("status") == "succeeded").alias("_succeeded"),
        F.bool_or((F.col("status") == "running") & F.col("finished_at").isNull()).alias("_running"),
    )
    joined = payloads.select("payload_id").join(per_payload, "payload_id", "left")
    succeeded = F.coalesce(F.col("_succeeded"), F.lit(False))
    return joined.select(
        "payload_id",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
        "last_status",
        succeeded.alias("succeeded"),
        (F.coalesce(F.col("_running"), F.lit(False)) & ~succeeded).alias("stuck"),
        (~succeeded).alias("needs_load"),
    )


def pending_payloads(payloads: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Payloads without any succeeded attempt in the run log."""
    done = load_runs.where(F.col("status") == "succeeded").select("payload_id")
    return payloads.join(done, "payload_id", "left_anti")
