"""Transit relations against hand-worked answers and plain searches, and the feed's streams over restarts."""

import datetime as dt
import os
import random
import tempfile
from hindcast.schemas import TRANSIT_STOP_TIMES, TRANSIT_STOPS, TRANSIT_TRIPS, VEHICLE_POSITIONS
from hindcast.streaming import silences as silence
from hindcast.streaming import transit as feed
from hindcast.streaming.sinks import read_versions

DAY = dt.date(2025, 9, 8)  # a Monday


def utc(hour, minute=0, second=0, day=8):
    return dt.datetime(2025, 9, day, hour, minute, second, tzinfo=dt.timezone.utc)


def plain_time(t):
    """As ``collect`` returns an instant."""
    return t.astimezone().replace(tzinfo=None)


def tables(spark):
    """One route with three stops a kilometre apart, timed from 23:50 past midnight."""
    stops = [(k, f"Stop {k}", 3.0 + k / 100, 101.0) for k in (1, 2, 3)] + [(4, "Nowhere", None, 101.0)]
    times = [(10, 1, 1, "23:50:00"), (10, 2, 2, "23:58:00"), (10, 3, 3, "24:06:00"), (10, 4, 4, "24:10:00"), (11, 1, 1, "9:00:00"), (11, 2, 2, None)]
    trips = [(10, 7, "One - Three", [1, 1, 9, 0]), (11, 7, "One - Three", [1, 2]), (12, 8, "Never", None), (13, 8, "Never", [])]
    return (
        spark.createDataFrame(times * 2, TRANSIT_STOP_TIMES),
        spark.createDataFrame(stops, TRANSIT_STOPS),
        spark.createDataFrame(trips, TRANSIT_TRIPS),
    )


def positions(spark, rows):
    return spark.createDataFrame([(1, trip, day, lat, 101.0, at, at) for trip, day, lat, at in rows], VEHICLE_POSITIONS)


RUN_REPORTS = [
    (10, DAY, 3.01, utc(15, 40)),
    (10, DAY, 3.0201, utc(16, 0)),  # two minutes late
    (10, DAY, 3.0199, utc(16, 1)),
    (10, DAY, 3.03, utc(16, 16)),  # ten minutes late, on the next calendar day
    (None, DAY, 3.01, utc(15, 0)),
    (10, None, 3.01, utc(15, 0)),
    (10, DAY, None, utc(15, 0)),
    (10, DAY, 3.01, None),
]


def _add(df, folder, name):
    part = tempfile.mkdtemp(prefix="part-")
    df.coalesce(1).write.mode("overwrite").parquet(part)
    (file,) = [f for f in os.listdir(part) if f.endswith(".parquet")]
    os.rename(os.path.join(part, file), os.path.join(folder, f"{name}.parquet"))


def test_late_reports_move_arrivals_back_after_a_restart(spark):
    stop_times, stops, _ = tables(spark)
    work = tempfile.mkdtemp(prefix="stream-")
    os.makedirs(f"{work}/in")
    run = lambda: feed.stream_stop_arrivals(spark, f"{work}/in", stop_times, stops, f"{work}/out", f"{work}/state", max_files=1)
    arrived = lambda: {r.stop_id: r.arrived_at for r in feed.read_arrivals(spark, f"{work}/out").collect()}
    _add(positions(spark, RUN_REPORTS[2:]), f"{work}/in", "first")
    run()
    assert arrived() == {2: plain_time(utc(16, 1)), 3: plain_time(utc(16, 16))}
    _add(positions(spark, RUN_REPORTS[:2] + RUN_REPORTS[3:]), f"{work}/in", "late")
    run()
    run()
    assert arrived() == {1: plain_time(utc(15, 40)), 2: plain_time(utc(16, 0)), 3: plain_time(utc(16, 16))}
    # The arrival that stayed the same was not written again.
    assert read_versions(spark, f"{work}/out", feed.ARRIVALS).count() == 4


def test_reports_delivered_again_are_stored_once(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    os.makedirs(f"{work}/in")
    at = utc(1)
    row = lambda lat, lon, fetched, seen=at, trip=None: (1, trip, None, lat, lon, seen, fetched)
    usable = [row(3.0, 101.0, utc(2)), row(3.0, 101.0, utc(3)), row(0.0, 101.0, utc(2))]
    bad = [row(0.0, 0.0, utc(2)), row(91.0, 1.0, utc(2)), row(float("nan"), 1.0, utc(2)), row(None, 1.0, utc(2)), row(3.0, 101.0, utc(2), None)]
    run = lambda: feed.ingest_vehicle_positions(spark, f"{work}/in", f"{work}/out", f"{work}/bad", f"{work}/state", max_files=1)
    _add(spark.createDataFrame(usable + bad, VEHICLE_POSITIONS), f"{work}/in", "a")
    run()
    _add(spark.createDataFrame([*usable, *bad, row(3.0, 101.0, utc(1, 30)), row(3.0, 101.0, utc(2), trip=5)], VEHICLE_POSITIONS), f"{work}/in", "b")
    run()
    found = [(r.trip_id, r.latitude, r.fetched_at) for r in feed.read_reports(spark, f"{work}/out").collect()]
    assert sorted(found, key=str) == sorted([(None, 3.0, plain_time(utc(1, 30))), (None, 0.0, plain_time(utc(2))), (5, 3.0, plain_time(utc(2)))], key=str)
    assert sorted(r.reason for r in feed.read_rejected(spark, f"{work}/bad").collect()) == [
        "impossible position", "impossible position", "no fix", "no position", "no time",
    ]


def test_late_reports_shorten_split_and_end_silences(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    os.makedirs(f"{work}/in")
    report = lambda vehicle, minute, trip=10: (vehicle, trip, DAY, None, None, utc(1 + minute // 60, minute % 60), utc(20))
    run = lambda: silence.stream_vehicle_silences(spark, f"{work}/in", f"{work}/out", f"{work}/state", max_files=1)
    known = lambda: sorted((r.vehicle_id, r.silent_since.minute, r.resumed_at and r.resumed_at.minute, r.within_run)
                           for r in silence.read_silences(spark, f"{work}/out").collect())
    # Ten minutes apart is no silence; vehicle 2 is silent since minute 5; vehicle 3 changes its trip meanwhile.
    first = [report(1, m) for m in (0, 10, 50, 58)] + [report(2, 5)] + [report(3, 0), report(3, 55, trip=11)]
    _add(spark.createDataFrame(first + first, VEHICLE_POSITIONS), f"{work}/in", "a")
    run()
    assert known() == [(1, 10, 50, True), (2, 5, None, False), (3, 0, 55, False)]
    late = [report(1, 30), report(2, 15), report(2, 25), report(2, 50), report(3, 0, trip=11), (2, 10, DAY, None, None, None, utc(2))]
    _add(spark.createDataFrame(late, VEHICLE_POSITIONS), f"{work}/in", "b")
    run()
    run()
    after = [(1, 10, 30, True), (1, 30, 50, True), (2, 25, 50, True), (3, 0, 55, True)]
    assert known() == after
    silence.compact_spans(spark, f"{work}/out", f"{work}/compact")
    assert silence.read_silences(spark, f"{work}/compact").count() == len(after)
    assert silence.read_all(spark, f"{work}/compact", silence.SPANS).count() == 3 + 2 + 2
