"""Column functions against plain-Python statements of the same rules, on generated inputs."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from hindcast.config import CONDITION_RULES
from hindcast.functions import classify_condition, exact_mean_rounded, local_date, local_hour

WORDS = ["ribut", "petir", "tiada", "hujan", "berangin", "mendung", "cerah", "di", "-", " ", " ", "RIBUT PETIR", "Tiada Hujan"]


def python_category(text):
    if text is None:
        return "Other"
    low = text.lower()
    for keyword, category in CONDITION_RULES:
        if keyword in low:
            return category
    return "Other"


phrases = st.lists(st.lists(st.sampled_from(WORDS), max_size=6).map(" ".join), min_size=1, max_size=60)


@settings(max_examples=5, deadline=None)
@given(phrases)
def test_category_rules_and_case_law(spark, texts):
    rows = [(t, t.upper(), t.lower()) for t in texts]
    df = spark.createDataFrame(rows, "t string, u string, l string")
    got = df.select(
        "t", classify_condition("t").alias("c"), classify_condition("u").alias("cu"), classify_condition("l").alias("cl")
    ).collect()
    for r in got:
        assert r["c"] == python_category(r["t"])
        assert r["c"] == r["cu"] == r["cl"]


instants = st.lists(
    st.datetimes(min_value=dt.datetime(2020, 1, 1), max_value=dt.datetime(2030, 1, 1)), min_size=1, max_size=80
)


@settings(max_examples=5, deadline=None)
@given(instants)
def test_local_date_and_hour(spark, values):
    utc = [v.replace(tzinfo=dt.timezone.utc) for v in values]
    df = spark.createDataFrame([(v,) for v in utc], "ts timestamp")
    got = df.select("ts", local_date("ts").alias("d"), local_hour("ts").alias("h")).collect()
    for r, v in zip(sorted(got, key=lambda r: r["ts"]), sorted(utc)):
        local = v + dt.timedelta(hours=8)
        assert r["d"] == local.date()
        assert r["h"] == local.hour


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.integers(-60, 120), min_size=1, max_size=50), min_size=1, max_size=20))
def test_exact_mean_rounding(spark, groups):
    rows = [(sum(g), len(g)) for g in groups]
    df = spark.createDataFrame(rows, "s long, n long")
    got = [r[0] for r in df.select(exact_mean_rounded("s", "n")).collect()]
    for (s, n), value in zip(rows, got):
        want = float((Decimal(s) / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        assert value == want


def test_mean_of_no_values_is_null(spark):
    df = spark.createDataFrame([(0, 0)], "s long, n long")
    assert df.select(exact_mean_rounded("s", "n")).first()[0] is None
