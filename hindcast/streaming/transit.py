"""The live vehicle feed as streams: usable reports kept once, and arrivals at stops.

Reports may come late, again and in any order, so nothing is dropped for its
age.  What is known is in the stored tables, not in stream state, which keeps
memory the same however long a stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hindcast.functions import local_date
from hindcast.plans.transit import position_defect, stop_arrivals
from hindcast.schemas import VEHICLE_POSITIONS
from hindcast.streaming.sinks import read_least, run_available, stream_table, write_least

ARRIVALS = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("service_date", T.DateType()),
        T.StructField("stop_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

REPORTS = T.StructType([*VEHICLE_POSITIONS.fields, T.StructField("observed_on", T.DateType())])
REJECTED = T.StructType([*VEHICLE_POSITIONS.fields, T.StructField("reason", T.StringType())])


def ingest_vehicle_positions(
    spark: SparkSession, folder: str, target: str, rejected_target: str, checkpoint: str, name: str | None = None, max_files: int | None = None
) -> None:
    """Store every usable report once, with its earliest fetch, and the others with the reason.

    Reports are equal if all but their fetch time is.  ``target`` is
    partitioned by the local day of the report, and a batch is compared with
    the days it holds only.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        judged = batch.withColumn("reason", position_defect())
        usable = judged.where("reason is null").withColumn("observed_on", local_date("observed_at"))
        write_least(usable, batch_id, target, REPORTS, "fetched_at", "observed_on")
        write_least(judged.where("reason is not null"), batch_id, rejected_target, REJECTED, "fetched_at")

    run_available(stream_table(spark, folder, VEHICLE_POSITIONS, name, max_files).writeStream.foreachBatch(store), checkpoint)


def read_reports(spark: SparkSession, target: str) -> DataFrame:
    return read_least(spark, target, REPORTS, "fetched_at").select(VEHICLE_POSITIONS.names)


def read_rejected(spark: SparkSession, target: str) -> DataFrame:
    return read_least(spark, target, REJECTED, "fetched_at")


def stream_stop_arrivals(
    spark: SparkSession,
    folder: str,
    stop_times: DataFrame,
    stops: DataFrame,
    target: str,
    checkpoint: str,
    name: str | None = None,
    max_files: int | None = None,
) -> None:
    """Keep the first arrival of every run at every stop of its trip current as positions arrive.

    Each batch is joined with the timetable; an arrival is written if it is new
    or earlier than the stored one, so a late report moves it back.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        write_least(stop_arrivals(batch, stop_times, stops), batch_id, target, ARRIVALS, "arrived_at", "service_date")

    run_available(stream_table(spark, folder, VEHICLE_POSITIONS, name, max_files).writeStream.foreachBatch(store), checkpoint)


def read_arrivals(spark: SparkSession, target: str) -> DataFrame:
    return read_least(spark, target, ARRIVALS, "arrived_at")
