"""Alerts to saved responses that nobody loaded in time, from two streams: the responses and the loader's log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hindcast.schemas import LOAD_RUNS, PAYLOADS
from hindcast.sources.tables import read_relation, relation_exists, sink_append
from hindcast.streaming.sinks import read_current, run_available, stream_table, write_batch

VERDICTS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("source_path", T.StringType()),
        T.StructField("saved_at", T.TimestampType()),
        T.StructField("due_at", T.TimestampType()),
        T.StructField("attempts", T.LongType()),
        T.StructField("in_time", T.BooleanType()),
    ]
)
ALERTS = T.StructType([T.StructField("payload_id", T.LongType()), T.StructField("alerted_at", T.TimestampType())])


def _judged(responses: DataFrame, log: DataFrame, hours: int) -> DataFrame:
    """A verdict for every payload, kept by a streaming aggregation over both tables' rows.

    Whichever side comes first waits in the state, which holds a few values
    and the attempts of each response, never its body.
    """
    finished = F.when(F.col("status") == "succeeded", F.col("finished_at"))
    rows = responses.select("payload_id", F.struct("saved_at", "source_path").alias("saved")).unionByName(
        log.select("payload_id", F.struct("run_id", "started_at").alias("run"), finished.alias("loaded_at")), allowMissingColumns=True
    )
    due = F.timestamp_micros(F.unix_micros("saved.saved_at") + hours * 3_600_000_000)
    started = F.filter("runs", lambda r: r["started_at"] <= F.col("due_at"))
    return (
        rows.groupBy("payload_id")
        .agg(F.min("saved").alias("saved"), F.min("loaded_at").alias("loaded_at"), F.collect_set("run").alias("runs"))
        .where("saved is not null")
        .withColumn("due_at", due)
        .select(
            "payload_id",
            "saved.source_path",
            "saved.saved_at",
            "due_at",
            F.size(F.array_distinct(F.transform(started, lambda r: r["run_id"]))).cast("long").alias("attempts"),
            F.coalesce(F.col("loaded_at") <= F.col("due_at"), F.lit(False)).alias("in_time"),
        )
    )


def watch_loads(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    payloads: str | None = None,
    load_runs: str | None = None,
    hours: int = 24,
    max_files: int | None = None,
) -> None:
    """Judge every saved response in ``folder`` by the log lines that have arrived, then stop.

    ``payloads`` and ``load_runs`` name the two tables of ``folder``; without
    names they are its subfolders ``payloads`` and ``load_runs``.  Each batch
    stores the verdicts that changed.  No row is too late to count.
    """
    source = lambda name, schema, table: stream_table(spark, folder if table else f"{folder}/{name}", schema, table, max_files)
    judged = _judged(source("payloads", PAYLOADS, payloads), source("load_runs", LOAD_RUNS, load_runs), hours)

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, target)

    run_available(judged.writeStream.outputMode("update").foreachBatch(store), checkpoint)


def _now(now: dt.datetime | None) -> Column:
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")


def raise_alerts(spark: SparkSession, target: str, alerts: str, now: dt.datetime | None = None) -> int:
    """Append an alert for every response that is overdue at ``now`` and has none yet; returns how many.

    ``target`` is the table kept by ``watch_loads``.
    """
    overdue = read_current(spark, target, VERDICTS, ["payload_id"]).where(~F.col("in_time") & (F.col("due_at") < _now(now)))
    if relation_exists(spark, alerts):
        overdue = overdue.join(read_relation(spark, alerts, ALERTS), "payload_id", "left_anti")
    return sink_append(overdue.select("payload_id", _now(now).alias("alerted_at")), alerts)


def read_overdue(spark: SparkSession, target: str, alerts: str) -> DataFrame:
    """The alerts that still hold, with what is known of each response now.

    An alert falls away when a log line that came late shows that the response
    was loaded in time.
    """
    current = read_current(spark, target, VERDICTS, ["payload_id"]).where(~F.col("in_time"))
    alerted = read_relation(spark, alerts, ALERTS)
    return current.join(alerted, "payload_id", "left_semi").select("payload_id", "source_path", "saved_at", "due_at", "attempts")
