"""Streaming queries survive restarts, take input in any order, and end equal to the batch relations."""

import datetime as dt
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hindcast.plans.accuracy import forecast_accuracy, score_vintages
from hindcast.plans.snapshots import LATEST_KEYS, latest_forecast
from hindcast.schemas import HISTORY, HISTORY_COLUMNS
from hindcast.sources.payloads import ingest_rows
from hindcast.sources.tables import read_table, scan_history
from hindcast.streaming import accuracy as stream_acc
from hindcast.streaming import ingest as stream_ingest
from hindcast.streaming import maintained
from hindcast.streaming.sinks import BATCH_COLUMN, compact, read_versions


def _same(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def _write_part(df, folder, i):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))
    # Stream sources read plain files; move each part's data file to the source folder.
    part_dir = os.path.join(folder, f"part{i}")
    for name in os.listdir(part_dir):
        if name.endswith(".parquet"):
            os.rename(os.path.join(part_dir, name), os.path.join(folder, f"chunk{i}.parquet"))


@pytest.fixture(scope="module")
def history(spark, sf0001):
    return scan_history(spark, sf0001)


def _arrivals(history):
    # Newest pulls arrive first and the oldest last, as backfills do.
    cut1, cut2 = "2025-09-01", "2025-05-01"
    return [
        history.where(F.col("ingested_at") >= F.lit(cut1).cast("timestamp")),
        history.where((F.col("ingested_at") < F.lit(cut1).cast("timestamp")) & (F.col("ingested_at") >= F.lit(cut2).cast("timestamp"))),
        history.where(F.col("ingested_at") < F.lit(cut2).cast("timestamp")),
    ]


@pytest.mark.parametrize(
    "run,read,expected",
    [
        (maintained.stream_latest_forecast, maintained.read_stream_latest, latest_forecast),
        (stream_acc.stream_accuracy, stream_acc.read_stream_accuracy, forecast_accuracy),
        (maintained.stream_defect_counts, maintained.read_defect_counts, maintained.defect_counts),
    ],
)
def test_restart_and_late_rows(spark, history, run, read, expected):
    work = tempfile.mkdtemp(prefix="stream-")
    source, target, ckpt = f"{work}/in", f"{work}/out", f"{work}/ckpt"
    os.makedirs(source)
    parts = _arrivals(history)
    _write_part(parts[0], source, 0)
    run(spark, source, target, ckpt, max_files=1)
    _write_part(parts[1], source, 1)
    _write_part(parts[2], source, 2)
    run(spark, source, target, ckpt, max_files=1)
    run(spark, source, target, ckpt, max_files=1)
    _same(read(spark, target), expected(history))


def test_stream_goes_on_with_the_compacted_table(spark, history):
    work = tempfile.mkdtemp(prefix="stream-")
    source, ckpt = f"{work}/in", f"{work}/ckpt"
    os.makedirs(source)
    parts = _arrivals(history)
    # Oldest first, so that later parts replace stored rows.
    for i in (2, 1):
        _write_part(parts[i], source, i)
        maintained.stream_latest_forecast(spark, source, f"{work}/all", ckpt)
    compact(spark, f"{work}/all", f"{work}/small", HISTORY, LATEST_KEYS)
    stored = read_versions(spark, f"{work}/small", HISTORY)
    assert stored.count() == stored.select(*LATEST_KEYS).distinct().count()
    assert stored.count() < read_versions(spark, f"{work}/all", HISTORY).count()
    _write_part(parts[0], source, 0)
    maintained.stream_latest_forecast(spark, source, f"{work}/small", ckpt)
    _same(maintained.read_stream_latest(spark, f"{work}/small"), latest_forecast(history))


def test_scores_follow_late_and_replaced_rows(spark):
    """Made-up forecasts of one place: each arrival and the scores that must then be stored."""
    work = tempfile.mkdtemp(prefix="stream-")
    source, target, ckpt = f"{work}/in", f"{work}/out", f"{work}/ckpt"
    os.makedirs(source)
    arrivals = [
        # A stale row, the same-day forecast, an earlier forecast that comes late, a newer same-day forecast.
        ((1, 1), (1, 5, 2), 30, []),
        ((2, 3), (2, 3, 2), 30, []),
        ((2, 3), (2, 1, 2), 33, [(2, 33, 30, 3)]),
        ((2, 3), (2, 3, 5), 31, [(2, 33, 31, 2)]),
    ]
    for i, (day, (month, pull_day, hour), high, expected) in enumerate(arrivals):
        pulled = dt.datetime(2030, month, pull_day, hour, tzinfo=dt.timezone.utc)
        row = ("Ds900", "Ujian", dt.date(2030, *day), "Hujan", "Hujan", "Hujan", "Hujan", "Pagi", 20, high, pulled)
        _write_part(spark.createDataFrame([dict(zip(HISTORY_COLUMNS, row))], HISTORY), source, i)
        stream_acc.stream_accuracy(spark, source, target, ckpt)
        rows = stream_acc.read_stream_accuracy(spark, target).collect()
        got = [(r["lead_time_days"], r["predicted_max_temp"], r["actual_max_temp"], r["max_temp_error"]) for r in rows]
        assert got == expected


def test_changed_days_are_scored_with_one_shuffle_of_the_vintages(spark):
    """Made-up vintages of two places: batch 2 replaces one forecast of place a."""
    work = tempfile.mkdtemp(prefix="stream-")

    def vintage(place, pulled, high, batch):
        target = dt.date(2030, 2, 3)
        lead = (target - dt.date(2030, 2, pulled)).days
        return (place, None, target, dt.date(2030, 2, pulled), lead, 20, high, None, dt.date(2030, 2, 1), batch)

    rows = [vintage("a", 3, 30, 0), vintage("a", 2, 31, 0), vintage("a", 1, 32, 1), vintage("a", 2, 35, 2), vintage("b", 3, 30, 0), vintage("b", 1, 33, 1)]
    schema = StructType([*stream_acc.VINTAGES.fields, StructField(BATCH_COLUMN, LongType())])
    spark.createDataFrame(rows, schema).write.partitionBy("target_month", BATCH_COLUMN).parquet(work + "/vintages")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        scores = score_vintages(stream_acc.newest_touched(read_versions(spark, work + "/vintages", stream_acc.VINTAGES), 2))
        got = sorted((r.location_id, r.lead_time_days, r.predicted_max_temp, r.actual_max_temp) for r in scores.collect())
        plan = scores._jdf.queryExecution().sparkPlan().toString()
        dealt = scores._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert got == [("a", 1, 35, 30), ("a", 2, 32, 30)]
    # Every vintage is read for one side of the join only, and no step deals rows out by the issue day.
    assert "PushedFilters" in plan and "EqualTo(lead_time_days,0)" in plan and "GreaterThanOrEqual(lead_time_days,1)" in plan
    assert "hashpartitioning(location_id" in dealt and not re.search(r"hashpartitioning\([^)]*issue_date", dealt)


def test_pull_counts_match_batch(spark, history):
    work = tempfile.mkdtemp(prefix="stream-")
    source, target, ckpt = f"{work}/in", f"{work}/out", f"{work}/ckpt"
    os.makedirs(source)
    for i, part in enumerate(_arrivals(history)):
        _write_part(part, source, i)
        maintained.stream_pull_counts(spark, source, target, ckpt, max_files=1)
    got = maintained.read_pull_counts(spark, target)
    w = F.window("ingested_at", "1 hour")
    want = history.groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ingested_at").alias("pulls"),
        F.count_if(F.col("max_temp").isNull()).alias("null_max_temp"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "rows", "pulls", "null_max_temp")
    _same(got, want)


def test_incremental_ingest_loads_each_payload_once(spark, sf0001):
    payloads = read_table(spark, sf0001, "payloads")
    work = tempfile.mkdtemp(prefix="stream-")
    source, target, quarantine, ckpt = f"{work}/in", f"{work}/history", f"{work}/q", f"{work}/ckpt"
    os.makedirs(source)
    late_first = payloads.orderBy(F.col("saved_at").desc())
    n = payloads.count()
    first = late_first.limit(n // 2)
    rest = late_first.join(first.select("payload_id"), "payload_id", "left_anti")
    _write_part(first, source, 0)
    stream_ingest.ingest_incremental(spark, source, target, quarantine, ckpt)
    stream_ingest.ingest_incremental(spark, source, target, quarantine, ckpt)
    _write_part(rest, source, 1)
    stream_ingest.ingest_incremental(spark, source, target, quarantine, ckpt)
    _same(stream_ingest.read_loaded_history(spark, target), ingest_rows(payloads))
