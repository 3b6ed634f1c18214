"""Loading by table name: each step on its own, and a second run."""

import datetime as dt
import uuid

import pytest

from hindcast.plans.snapshots import latest_forecast
from hindcast.plans.warehouse import load_warehouse, table_summary
from hindcast.sources.payloads import ingest_rows
from hindcast.sources.tables import read_table, scan_history

RESULTS = {"latest_forecast", "forecast_vintages", "daily_conditions", "forecast_accuracy", "location_stats"}


@pytest.fixture(scope="module")
def inputs(spark, sf0001):
    return scan_history(spark, sf0001), read_table(spark, sf0001, "payloads")


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_named_tables_are_created_replaced_and_left_alone(spark, inputs):
    history, payloads = inputs
    raw, derived = (f"{k}_{uuid.uuid4().hex[:8]}" for k in ("raw", "derived"))
    # A namespace that exists, with a table of another name and an old result of another shape.
    spark.sql(f"create database {derived}")
    spark.range(3).write.saveAsTable(f"{derived}.keep_me")
    spark.range(5).write.saveAsTable(f"{derived}.latest_forecast")
    names = load_warehouse(history, payloads, raw, derived)
    assert set(names) == {f"{raw}.forecast_history"} | {f"{derived}.{n}" for n in RESULTS}
    loaded = history.unionAll(ingest_rows(payloads).select(*history.columns))
    assert same(spark.table(f"{raw}.forecast_history"), loaded)
    assert same(spark.table(f"{derived}.latest_forecast"), latest_forecast(loaded))
    assert spark.table(f"{derived}.keep_me").count() == 3
    first = sorted(table_summary(spark, names).collect())
    assert load_warehouse(history, payloads, raw, derived) == names
    assert sorted(table_summary(spark, names).collect()) == first
    assert {t.name for t in spark.catalog.listTables(derived)} == RESULTS | {"keep_me"}


def test_summary_of_tables_without_days(spark):
    space = f"summary_{uuid.uuid4().hex[:8]}"
    spark.sql(f"create database {space}")
    spark.range(2).write.saveAsTable(f"{space}.plain")
    spark.createDataFrame([(dt.date(2025, 1, 2),), (None,)], "target_date date").write.saveAsTable(f"{space}.dated")
    rows = table_summary(spark, [f"{space}.plain", f"{space}.dated"]).collect()
    assert [tuple(r) for r in rows] == [("plain", 2, None, None), ("dated", 2, dt.date(2025, 1, 2), dt.date(2025, 1, 2))]
