"""Scoring advance forecasts as soon as the matching same-day forecast arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hindcast.functions import classify_condition, lead_time_days, month_start
from hindcast.operators.topn import latest_per_key
from hindcast.plans.accuracy import ACCURACY_COLUMNS, score_vintages
from hindcast.plans.snapshots import VINTAGE_KEYS, VINTAGE_TIEBREAK, with_issue_date
from hindcast.schemas import HISTORY
from hindcast.streaming.sinks import BATCH_COLUMN, read_current, read_versions, run_available, stream_table, write_batch

ACCURACY = T.StructType(
    [
        T.StructField("location_id", T.StringType()),
        T.StructField("location_name", T.StringType()),
        T.StructField("target_date", T.DateType()),
        T.StructField("issue_date", T.DateType()),
        T.StructField("lead_time_days", T.LongType()),
        T.StructField("predicted_max_temp", T.LongType()),
        T.StructField("actual_max_temp", T.LongType()),
        T.StructField("max_temp_error", T.LongType()),
        T.StructField("abs_max_temp_error", T.LongType()),
        T.StructField("predicted_min_temp", T.LongType()),
        T.StructField("actual_min_temp", T.LongType()),
        T.StructField("min_temp_error", T.LongType()),
        T.StructField("predicted_condition", T.StringType()),
        T.StructField("actual_condition", T.StringType()),
        T.StructField("condition_correct", T.BooleanType()),
    ]
)

VINTAGES = T.StructType(
    [
        T.StructField("location_id", T.StringType()),
        T.StructField("location_name", T.StringType()),
        T.StructField("target_date", T.DateType()),
        T.StructField("issue_date", T.DateType()),
        T.StructField("lead_time_days", T.LongType()),
        T.StructField("min_temp", T.LongType()),
        T.StructField("max_temp", T.LongType()),
        T.StructField("summary_condition", T.StringType()),
        T.StructField("target_month", T.DateType()),
    ]
)

SCORE_KEYS = ("location_id", "target_date", "issue_date")


def newest_vintages(rows: DataFrame) -> DataFrame:
    """The forecast vintages as an aggregation that a stream can keep: the newest row of every issue day."""
    newest_first = F.struct((-F.unix_micros("ingested_at")).alias("_newest"), *[F.col(c) for c in VINTAGE_TIEBREAK])
    newest = (
        with_issue_date(rows)
        .where(F.col("location_id").isNotNull() & (F.col("forecast_date") >= F.col("issue_date")))
        .groupBy(*VINTAGE_KEYS)
        .agg(F.min_by(F.struct(*VINTAGE_TIEBREAK), newest_first).alias("row"))
    )
    return newest.select(
        "location_id",
        "row.location_name",
        F.col("forecast_date").alias("target_date"),
        "issue_date",
        lead_time_days("forecast_date", "issue_date").cast("long").alias("lead_time_days"),
        "row.min_temp",
        "row.max_temp",
        classify_condition("row.summary_forecast").alias("summary_condition"),
        month_start("forecast_date").alias("target_month"),
    )


def vintage_table(target: str) -> str:
    """Where the vintages behind the accuracy table ``target`` are stored."""
    return f"{target.rstrip('/')}_vintages"


def newest_touched(stored: DataFrame, batch_id: int) -> DataFrame:
    """The newest version of every vintage of the target days that batch ``batch_id`` changed.

    Only the target months of the batch are read back; their list is as short
    as the calendar.  Earlier vintages are looked up by place and target day;
    then all are dealt out by these, which serves both finding the newest
    version of a vintage and joining it to its same-day forecast.
    """
    changed = stored.where(F.col(BATCH_COLUMN) == batch_id)
    months = [row["target_month"] for row in changed.select("target_month").distinct().collect()]
    days = changed.select("location_id", "target_date").distinct()
    earlier = stored.where((F.col(BATCH_COLUMN) != batch_id) & F.col("target_month").isin(months))
    touched = changed.unionByName(earlier.join(days, ["location_id", "target_date"], "left_semi"))
    # The lead follows from the days.  As a key it changes no group, and each side of a join reads only the leads it needs.
    keys = (*SCORE_KEYS, "lead_time_days")
    return latest_per_key(touched.repartition("location_id", "target_date"), keys, BATCH_COLUMN, clustered=True)


def _score_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    """Store the changed vintages, then score every target day that has one."""
    spark, table = batch.sparkSession, vintage_table(target)
    write_batch(batch, batch_id, table, ("target_month",))
    write_batch(score_vintages(newest_touched(read_versions(spark, table, VINTAGES), batch_id)), batch_id, target)


def stream_accuracy(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    name: str | None = None,
    max_files: int | None = None,
) -> None:
    """Keep forecast_accuracy current as history rows stream in, in any order.

    A streaming aggregation keeps the newest vintage of each (location, target
    day, issue day), so the rows of a much polled location are combined before
    they are shuffled.  Whenever a target day receives rows, all its scored
    rows are written again, so a later pull that replaces a prediction or the
    actual updates every affected row.  The vintages are stored beside
    ``target``, in ``vintage_table(target)``.
    """
    vintages = newest_vintages(stream_table(spark, folder, HISTORY, name, max_files))

    def score(batch: DataFrame, batch_id: int) -> None:
        _score_batch(batch, batch_id, target)

    run_available(vintages.writeStream.outputMode("update").foreachBatch(score), checkpoint)


def read_stream_accuracy(spark: SparkSession, target: str) -> DataFrame:
    return read_current(spark, target, ACCURACY, SCORE_KEYS).select(*ACCURACY_COLUMNS)
