"""Vehicles that stop reporting, noticed while the feed runs.

A vehicle's reports form spans of presence, in which each report follows the
one before within the allowed gap.  A silence is what lies between two spans,
or after the last one.  Spans of different batches can be joined in any order,
and joining one twice changes nothing, so late and repeated reports need no
special care: each batch stores its own spans, and silences follow from all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hindcast.schemas import VEHICLE_POSITIONS
from hindcast.streaming.sinks import read_all, run_available, stream_table, write_batch

_RUNS = T.ArrayType(T.StructType([T.StructField("trip_id", T.LongType()), T.StructField("service_date", T.DateType())]))
SPANS = T.StructType(
    [
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("began_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("began_in", _RUNS),
        T.StructField("ended_in", _RUNS),
    ]
)


def _joined(spans: DataFrame, keys: Sequence[str], gap_seconds: int) -> DataFrame:
    """``spans`` with those merged that overlap or lie at most the gap apart.

    What a vehicle ran at the edges of a merged span is taken from all spans
    with that edge.
    """
    order = Window.partitionBy(*keys).orderBy("began_at", "ended_at")
    so_far = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.unix_micros("began_at") - F.unix_micros(so_far) > gap_seconds * 1_000_000, F.lit(True))
    numbered = spans.withColumn("_opens", opens.cast("int")).withColumn("_span", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    whole = Window.partitionBy(*keys, "_span")
    edges = numbered.withColumns({"_first": F.min("began_at").over(whole), "_last": F.max("ended_at").over(whole)})
    at_edge = lambda edge, outer, runs: F.array_distinct(F.flatten(F.collect_set(F.when(F.col(edge) == F.col(outer), F.col(runs)))))
    return (
        edges.groupBy(*keys, "_span")
        .agg(
            F.min("began_at").alias("began_at"),
            F.max("ended_at").alias("ended_at"),
            at_edge("began_at", "_first", "began_in").alias("began_in"),
            at_edge("ended_at", "_last", "ended_in").alias("ended_in"),
        )
        .drop("_span")
    )


def presence(positions: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """Spans in which each vehicle reported without a longer gap.  Reports without an observed_at don't count.

    Reports are first joined within hours, so a vehicle that reports all day
    fills no task.
    """
    run = F.when(F.col("trip_id").isNotNull() & F.col("service_date").isNotNull(), F.struct("trip_id", "service_date"))
    instants = positions.where("observed_at is not null").groupBy("vehicle_id", "observed_at").agg(F.collect_set(run).alias("runs"))
    spans = instants.select(
        "vehicle_id", F.col("observed_at").alias("began_at"), F.col("observed_at").alias("ended_at"),
        F.col("runs").alias("began_in"), F.col("runs").alias("ended_in"), F.date_trunc("hour", "observed_at").alias("_hour"),
    )
    within_hours = _joined(spans, ["vehicle_id", "_hour"], gap_seconds).drop("_hour")
    return _joined(within_hours, ["vehicle_id"], gap_seconds)


def silences(spans: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """(vehicle_id, silent_since, resumed_at, within_run) from spans of presence of any batches.

    A vehicle that hasn't come back has a null ``resumed_at``; it counts as
    silent once some other vehicle reported more than the gap later.
    ``within_run`` is true if it went silent and came back in one run.
    """
    whole = _joined(spans, ["vehicle_id"], gap_seconds)
    latest = whole.agg(F.max(F.unix_micros("ended_at"))).scalar()
    order = Window.partitionBy("vehicle_id").orderBy("began_at")
    after = whole.select(
        "vehicle_id",
        F.col("ended_at").alias("silent_since"),
        F.lead("began_at").over(order).alias("resumed_at"),
        F.coalesce(F.arrays_overlap("ended_in", F.lead("began_in").over(order)), F.lit(False)).alias("within_run"),
    )
    return after.where(F.col("resumed_at").isNotNull() | (latest - F.unix_micros("silent_since") > gap_seconds * 1_000_000))


def stream_vehicle_silences(
    spark: SparkSession, folder: str, target: str, checkpoint: str, name: str | None = None, max_files: int | None = None, gap_seconds: int = 600
) -> None:
    """Store the spans of presence of every batch of the live feed, then stop."""

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(presence(batch, gap_seconds), batch_id, target)

    run_available(stream_table(spark, folder, VEHICLE_POSITIONS, name, max_files).writeStream.foreachBatch(store), checkpoint)


def read_silences(spark: SparkSession, target: str, gap_seconds: int = 600) -> DataFrame:
    """All silences known now, also those that last."""
    return silences(read_all(spark, target, SPANS), gap_seconds)


def compact_spans(spark: SparkSession, source: str, target: str, gap_seconds: int = 600) -> None:
    """Write the spans of ``source``, joined, to the new table ``target``, with which the stream can go on."""
    write_batch(_joined(read_all(spark, source, SPANS), ["vehicle_id"], gap_seconds), -1, target)
