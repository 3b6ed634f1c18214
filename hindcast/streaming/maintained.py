"""Relations kept current as history rows stream in.

Arrival order is arbitrary (backfilled pulls may come last), so none of
these queries drops late rows: state is kept per key for as long as the key
exists, and every result equals the batch relation over all rows seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hindcast.functions import local_date
from hindcast.plans.snapshots import LATEST_KEYS, TIEBREAK_COLUMNS
from hindcast.schemas import HISTORY, HISTORY_COLUMNS
from hindcast.streaming.sinks import read_current, run_available, stream_table, write_batch


def _history_stream(spark: SparkSession, folder: str, name: str | None, max_files: int | None) -> DataFrame:
    return stream_table(spark, folder, HISTORY, name, max_files)


def stream_latest_forecast(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    name: str | None = None,
    max_files: int | None = None,
) -> None:
    """Keep the newest row per (location_id, forecast_date) as rows stream in.

    A streaming aggregation holds one row per key in the state store: the
    row with the greatest ingested_at (ties broken like the batch relation).
    A row pulled earlier can never replace it, however late it arrives.
    Each trigger writes the keys whose row changed.
    """
    rows = _history_stream(spark, folder, name, max_files)
    order = F.struct(
        (-F.unix_micros("ingested_at")).alias("_newest"), *[F.col(c) for c in TIEBREAK_COLUMNS]
    )
    latest = rows.groupBy(*LATEST_KEYS).agg(
        F.min_by(F.struct(*HISTORY_COLUMNS), order).alias("row")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("row.*"), batch_id, target)

    run_available(latest.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)


def read_stream_latest(spark: SparkSession, target: str) -> DataFrame:
    return read_current(spark, target, HISTORY, LATEST_KEYS).select(*HISTORY_COLUMNS)


PULL_COUNT_STATE = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("rows", T.LongType()),
        T.StructField("null_max_temp", T.LongType()),
    ]
)


def stream_pull_counts(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    name: str | None = None,
    max_files: int | None = None,
) -> None:
    """Hourly pull-time windows: rows, pulls and null maxima, late rows included.

    Distinct counts are not supported in streaming aggregations, so the state
    is kept one level finer -- per (hour window, pull instant) -- and the
    window totals are summed when read.  No watermark: a late row still
    updates its window.
    """
    rows = _history_stream(spark, folder, name, max_files)
    per_pull = rows.groupBy(F.window("ingested_at", "1 hour").alias("w"), "ingested_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("max_temp").isNull()).alias("null_max_temp"),
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(
            batch.select(
                F.col("w.start").alias("window_start"),
                F.col("w.end").alias("window_end"),
                "ingested_at",
                "rows",
                "null_max_temp",
            ),
            batch_id,
            target,
        )

    run_available(per_pull.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)


def read_pull_counts(spark: SparkSession, target: str) -> DataFrame:
    current = read_current(spark, target, PULL_COUNT_STATE, ["window_start", "ingested_at"])
    return current.groupBy("window_start", "window_end").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("pulls"),
        F.sum("null_max_temp").alias("null_max_temp"),
    )


DEFECT_COUNTS = T.StructType(
    [
        T.StructField("issue_date", T.DateType()),
        T.StructField("rows", T.LongType()),
        T.StructField("null_max_temp", T.LongType()),
        T.StructField("null_location_id", T.LongType()),
        T.StructField("stale_rows", T.LongType()),
        T.StructField("swapped", T.LongType()),
    ]
)


def defect_counts(rows: DataFrame) -> DataFrame:
    """Data-quality counts per local issue day (batch or stream)."""
    issue = local_date("ingested_at")
    return (
        rows.withColumn("issue_date", issue)
        .groupBy("issue_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("max_temp").isNull()).alias("null_max_temp"),
            F.count_if(F.col("location_id").isNull()).alias("null_location_id"),
            F.count_if(F.col("forecast_date").isNotNull() & (F.col("forecast_date") < F.col("issue_date"))).alias(
                "stale_rows"
            ),
            F.count_if(F.col("min_temp") > F.col("max_temp")).alias("swapped"),
        )
    )


def stream_defect_counts(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    name: str | None = None,
    max_files: int | None = None,
) -> None:
    """Running data-quality counts per local issue day."""
    counts = defect_counts(_history_stream(spark, folder, name, max_files))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, target)

    run_available(counts.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)


def read_defect_counts(spark: SparkSession, target: str) -> DataFrame:
    return read_current(spark, target, DEFECT_COUNTS, ["issue_date"])
