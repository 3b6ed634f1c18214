"""Hand-made history rows with known answers for every edge of the snapshot and accuracy rules.

All rows are made up for the test; dates are in 2025 and instants are UTC.
"""

import datetime as dt

import pytest

from hindcast.functions import classify_condition
from hindcast.plans.accuracy import forecast_accuracy, forecast_accuracy_by_join
from hindcast.plans.quality import quality_report
from hindcast.plans.snapshots import daily_conditions, forecast_vintages, latest_forecast
from hindcast.plans.stats import location_stats
from hindcast.schemas import HISTORY


def ts(month, day, h, m=0, s=0):
    return dt.datetime(2025, month, day, h, m, s, tzinfo=dt.timezone.utc)


D10, D11 = dt.date(2025, 3, 10), dt.date(2025, 3, 11)

# (row, id, name, forecast_date, ingested_at, min, max, summary)
ROWS = [
    (1, "A1", "Alpha", D10, ts(3, 3, 1), 23, 35, "Mendung"),
    (2, "A1", "Alpha", D10, ts(3, 8, 1), 24, 30, "Hujan"),
    (3, "A1", "Alpha", D10, ts(3, 9, 1), 24, 31, "Berangin"),
    (4, "A1", "Alpha", D10, ts(3, 9, 15, 59, 59), 26, 33, "RIBUT PETIR dan hujan"),
    (5, "A1", "Alpha", D10, ts(3, 9, 16), 25, 32, "Ribut petir"),
    (6, "A1", "Alpha", D10, ts(3, 10, 16), 22, 29, "Tiada hujan"),
    (7, "B1", "Beta", D10, ts(3, 9, 1), 24, 34, None),
    (8, "B1", "Beta", D10, ts(3, 10, 1), 25, None, "Cerah"),
    (9, "C1", "Alpha", D11, ts(3, 10, 1), 27, 34, "Berangin dan mendung"),
]


@pytest.fixture(scope="module")
def history(spark):
    data = [(i, n, d, None, None, None, summ, None, mn, mx, t) for _, i, n, d, t, mn, mx, summ in ROWS]
    return spark.createDataFrame(data, HISTORY)


def _row_ids(df, history_rows=ROWS):
    """Map result rows back to fixture rows by (id, date, min, max)."""
    index = {(i, d, mn, mx): r for r, i, _, d, _, mn, mx, _ in history_rows}
    date_col = "forecast_date" if "forecast_date" in df.columns else "target_date"
    return sorted(index[(x["location_id"], x[date_col], x["min_temp"], x["max_temp"])] for x in df.collect())


def test_latest_keeps_stale_rows(history):
    assert _row_ids(latest_forecast(history)) == [6, 8, 9]


def test_vintages_drop_stale_and_replaced_rows(history):
    v = forecast_vintages(history)
    assert _row_ids(v) == [1, 2, 4, 5, 7, 8, 9]
    leads = {(r["location_id"], r["issue_date"]): r["lead_time_days"] for r in v.collect()}
    assert leads[("A1", dt.date(2025, 3, 3))] == 7
    assert leads[("A1", dt.date(2025, 3, 9))] == 1
    assert leads[("A1", dt.date(2025, 3, 10))] == 0


def test_daily_conditions(history):
    got = {r["location_id"]: (r["temp_range"], r["summary_condition"]) for r in daily_conditions(history).collect()}
    assert got == {"A1": (7, "No rain"), "B1": (None, "Other"), "C1": (7, "Windy")}


@pytest.mark.parametrize("plan", [forecast_accuracy, forecast_accuracy_by_join])
def test_accuracy(history, plan):
    got = {
        (r["issue_date"], r["location_id"]): (
            r["lead_time_days"],
            r["max_temp_error"],
            r["abs_max_temp_error"],
            r["min_temp_error"],
            r["condition_correct"],
        )
        for r in plan(history).collect()
    }
    assert got == {
        (dt.date(2025, 3, 3), "A1"): (7, 3, 3, -2, False),
        (dt.date(2025, 3, 8), "A1"): (2, -2, 2, -1, False),
        (dt.date(2025, 3, 9), "A1"): (1, 1, 1, 1, True),
        (dt.date(2025, 3, 9), "B1"): (1, None, None, -1, True),
    }


def test_quality_report_fails_exactly_three(history):
    failing = {
        (r["relation"], r["column_name"], r["check"]): r["failing_rows"]
        for r in quality_report(history).collect()
        if not r["passed"]
    }
    assert quality_report(history).count() == 16
    assert failing == {
        ("latest_forecast", "max_temp", "not_null"): 1,
        ("daily_conditions", "temp_range", "not_null"): 1,
        ("forecast_accuracy", "lead_time_days", "accepted_values"): 1,
    }


def test_location_stats(history):
    got = {r["location_id"]: tuple(r)[2:] for r in location_stats(history).collect()}
    assert got == {
        "B1": (2, 34.0, None, 24.5, 10.0, 1),
        "C1": (1, 34.0, None, 27.0, 7.0, 2),
        "A1": (6, 31.67, 2.16, 24.0, 7.67, 3),
    }


@pytest.mark.parametrize(
    "phrase,category",
    [
        ("Hujan dan RIBUT PETIR", "Thunderstorms"),
        ("Tiada ribut petir", "Thunderstorms"),
        ("Tiada hujan", "No rain"),
        ("Tiada-hujan", "Rain"),
        ("Berangin dan hujan", "Rain"),
        ("Mendung dan berangin", "Windy"),
        ("Mendung", "Cloudy"),
        ("Cerah", "Other"),
        ("", "Other"),
        (None, "Other"),
    ],
)
def test_classifier(spark, phrase, category):
    df = spark.createDataFrame([(phrase,)], "p string")
    assert df.select(classify_condition("p")).first()[0] == category


def test_rounding_halves_away_from_zero(spark):
    # 801 / 40 = 20.025 exactly; a double rounds it down, the exact rule up.
    rows = [("X", "x", D10, None, None, None, None, None, 0, v, ts(3, 1, 1)) for v in [20] * 39 + [21]]
    rows = [r[:9] + (20 + (1 if i < 1 else 0),) + r[10:] for i, r in enumerate(rows)]
    df = spark.createDataFrame(rows, HISTORY)
    total = sum(r[9] for r in rows)
    assert total == 801
    assert location_stats(df).first()["avg_max_temp"] == 20.03
