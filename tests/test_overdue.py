"""Alerts to responses that weren't loaded in time, over restarts and late log lines."""

import datetime as dt
import tempfile

from hindcast.schemas import LOAD_RUNS, PAYLOADS
from hindcast.streaming import overdue

DAY = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)


def after(hours):
    return DAY + dt.timedelta(hours=hours)


def test_each_overdue_response_gets_one_alert(spark):
    work = tempfile.mkdtemp(prefix="loads-")
    verdicts, alerts = f"{work}/verdicts", f"{work}/alerts"

    def arrive(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{work}/in/{name}")

    payload = lambda i, hours=0: (i, f"/{i}", after(hours), after(hours), 200, "[]")
    attempt = lambda run, i, start, end, status="succeeded": (run, i, after(start), None if end is None else after(end), status, None)

    def look(hours):
        overdue.watch_loads(spark, f"{work}/in", verdicts, f"{work}/state")
        raised = overdue.raise_alerts(spark, verdicts, alerts, after(hours))
        return raised, sorted((r.payload_id, r.attempts) for r in overdue.read_overdue(spark, verdicts, alerts).collect())

    # The log of payload 2 comes before the payload; a line written twice counts once; payload 99 never comes.
    arrive("load_runs", [attempt(1, 2, 1, 24), attempt(2, 3, 1, 2, "failed"), attempt(2, 3, 1, 2, "failed"), attempt(3, 99, 1, 2)], LOAD_RUNS)
    arrive("payloads", [payload(1), payload(2), payload(3), payload(4), payload(5, hours=10)], PAYLOADS)
    assert look(24) == (0, [])
    assert look(25) == (3, [(1, 0), (3, 1), (4, 0)])
    # Payload 1 was loaded too late; payload 4 in time, as its late log line shows; payload 5 is due now.
    arrive("load_runs", [attempt(4, 1, 23, 30), attempt(5, 1, 26, 31), attempt(6, 4, 2, 3), attempt(7, 5, 12, None, "running")], LOAD_RUNS)
    assert look(35) == (1, [(1, 1), (3, 1), (5, 1)])
    assert look(36) == (0, [(1, 1), (3, 1), (5, 1)])
    assert spark.read.parquet(alerts).count() == 4
