"""Reports over a small forecast history whose answers were worked out by hand.

All rows are made up for the test: two places, pulled at nine in the morning local time.
"""

import datetime as dt

import pytest

from hindcast.plans import accuracy, stats
from hindcast.plans.quality import declared_checks_report
from hindcast.plans.snapshots import daily_conditions, forecast_vintages
from hindcast.schemas import CHECK_SPECS, HISTORY

# (place, target day, pull day, minimum, maximum, summary), days of March 2025
FORECASTS = [
    ("R1", 9, 9, 22, 34, "Tiada hujan"),
    ("R1", 10, 7, 24, 33, "Hujan"),
    ("R1", 10, 9, 23, 30, "Ribut petir"),
    ("R1", 10, 10, 24, 31, "Ribut petir"),
    ("R1", 11, 10, 24, 35, "Hujan"),
    ("R1", 11, 11, 25, None, "Hujan"),
    ("R1", 12, 9, 24, 32, "Hujan"),
    ("R1", 12, 10, 24, 33, "Hujan"),
    ("R1", 16, 15, 24, 30, "Hujan"),
    ("R1", 16, 16, 24, 30, "Hujan"),
    ("R1", 17, 17, 24, 33, "Tiada hujan"),
    ("R1", 18, 17, 24, 30, "Hujan"),
    ("R1", 18, 18, 24, 32, "Hujan"),
    ("R2", 10, 9, 20, 30, "Hujan"),
    ("R2", 10, 10, 20, 30, "Hujan"),
]


def day(d):
    return dt.date(2025, 3, d)


@pytest.fixture(scope="module")
def history(spark):
    pulled = lambda d: dt.datetime(2025, 3, d, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [(p, p, day(t), None, None, None, s, None, low, high, pulled(d)) for p, t, d, low, high, s in FORECASTS], HISTORY
    )


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_forecast_revisions(history):
    found = accuracy.forecast_revisions(forecast_vintages(history))
    assert rows(found) == [
        ("R1", day(10), day(9), day(7), 1, -3, -1, True),
        ("R1", day(10), day(10), day(9), 0, 1, 1, False),
        ("R1", day(11), day(11), day(10), 0, None, 1, False),
        ("R1", day(12), day(10), day(9), 2, 1, 0, False),
        ("R1", day(16), day(16), day(15), 0, 0, 0, False),
        ("R1", day(18), day(18), day(17), 0, 2, 0, False),
        ("R2", day(10), day(10), day(9), 0, 0, 0, False),
    ]


def test_skill_vs_persistence(history):
    # Counted: day 10 from day 9 (errors 1 and 3) and day 18 from day 17 (errors 2 and 1).
    found = accuracy.skill_vs_persistence(accuracy.forecast_accuracy(history), forecast_vintages(history))
    assert rows(found) == [(1, 2, 1.5, 2.0, 0.25)]


def test_missing_actuals(history):
    assert rows(accuracy.missing_actuals(forecast_vintages(history))) == [("R1", day(12), 2, day(9), day(10))]


def test_rolling_accuracy_by_region(spark, history):
    locations = spark.createDataFrame([("R1", "JHR"), ("R2", None)], "location_id string, state_code string")
    states = spark.createDataFrame([("JHR", "South")], "state_code string, region string")
    regions = accuracy.region_map(locations, states)
    found = rows(accuracy.rolling_accuracy_by_region(accuracy.forecast_accuracy(history), regions))
    assert [r[:3] for r in found] == [
        ("South", day(10), 2),
        ("South", day(11), 3),
        ("South", day(16), 4),
        ("South", day(18), 2),
    ]
    measures = [(0.5, 1.5, 1 / 2), (0.5, 1.5, 2 / 3), (1 / 3, 1.0, 3 / 4), (-1.0, 1.0, 1.0)]
    assert [r[3:] for r in found] == [pytest.approx(m) for m in measures]


def test_wet_spells(history):
    assert rows(stats.wet_spells(daily_conditions(history))) == [("R1", day(10), day(12), 3, 1)]


def test_failing_uniqueness_check(spark, history):
    specs = spark.createDataFrame(
        [
            (1, "forecast_accuracy", ["location_id", "target_date"], "unique", None, None, None),
            (2, "latest_forecast", ["location_id"], "unique", None, None, None),
            (3, "latest_forecast", ["location_id", "forecast_date"], "unique", None, None, None),
        ],
        CHECK_SPECS,
    )
    found = declared_checks_report(history, specs).select("check_id", "failing_rows", "passed")
    assert rows(found) == [(1, 2, False), (2, 7, False), (3, 0, True)]
