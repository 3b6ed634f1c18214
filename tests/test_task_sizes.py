"""What one task holds depends on the shuffle, not on how large the files are that it reads."""

import datetime as dt

import pytest

from hindcast.plans.ingest import quarantine_rows
from hindcast.plans.profiles import dedupe_history
from hindcast.plans.quality import check_unique
from hindcast.plans.snapshots import forecast_vintages, latest_forecast, without_replaced
from hindcast.schemas import HISTORY, HISTORY_COLUMNS, PAYLOADS
from hindcast.sources.payloads import accepted_rows, assess_payloads, outcome_rows

PULL = dt.datetime(2025, 1, 1, 3)


def row(place, day=1, hours=0, **other):
    """A made-up forecast."""
    values = {"location_id": place, "forecast_date": dt.date(2025, 1, day), "min_temp": 20, "max_temp": 30, "ingested_at": PULL + dt.timedelta(hours=hours)}
    return tuple((values | other).get(c) for c in HISTORY_COLUMNS)


@pytest.fixture(scope="module")
def history(spark):
    schema = [HISTORY[c] for c in HISTORY_COLUMNS]
    rows = [row("a"), row("a"), row("a", hours=1), row("a", 2), row("b"), row("b", max_temp=31), row("b", max_temp=31), row(None), row(None)]
    return spark.createDataFrame(rows, type(HISTORY)(schema))


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("relation, work", [(latest_forecast, "Sort "), (forecast_vintages, "Sort "), (dedupe_history, "Aggregate(")])
def test_rows_are_brought_together_before_they_are_held(history, relation, work):
    above, below = plan(relation(history)).split("Exchange hashpartitioning", 1)
    assert work in above and work not in below


def test_replaced_forecasts_are_dropped_before_the_shuffle(spark, history):
    # Made-up pulls: three of each place and day, a tie, and rows without a place, a day or a pull instant.
    pulls = [row(place, day, hours) for place in ("a", "b", None) for day in (1, 2) for hours in (0, 24, 48)]
    odd = [row("a", hours=48, max_temp=33), row("b", forecast_date=None), row("b", hours=9, forecast_date=None), row("c", 3, ingested_at=None), row("a", 3)]
    rows = spark.createDataFrame(pulls + odd, history.schema)
    kept = without_replaced(rows)
    assert kept.columns == rows.columns
    assert kept.count() == 6 + len(odd)
    for some in (rows, history, history.limit(0)):
        got, want = latest_forecast(without_replaced(some)), latest_forecast(some)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    above, below = plan(latest_forecast(kept)).split("Exchange hashpartitioning", 1)
    assert "Window" in above and "BroadcastHashJoin" not in above and "BroadcastHashJoin" in below


def test_only_pulls_with_repeated_keys_are_compared_in_full(history):
    found = check_unique(history)
    got = {(r.location_id, r.forecast_date.day, r.rows, r.versions, r.conflicting) for r in found.collect()}
    assert got == {("a", 1, 2, 1, False), ("b", 1, 3, 2, True), (None, 1, 2, 1, False)}
    # The filter is applied where the history is read, before its rows are shuffled.
    assert "Join" in plan(found).split("Exchange hashpartitioning", 1)[1]
    assert "SortMergeJoin" not in plan(found)


def test_outcomes_are_the_accepted_rows_and_the_quarantine_list(spark):
    record = '{"location": {"location_id": "a", "location_name": "A"}, "date": "%s", "morning_forecast": null, "afternoon_forecast": "x", "night_forecast": "x", "summary_forecast": "x", "summary_when": "x", "min_temp": 20, "max_temp": 30}'
    good, bad = record % "2025-01-02", record % "2025-02-30"
    # Made-up responses: two records, none, a bad date in the second record, not JSON, a failed request.
    bodies = [(200, f"[{good}, {good}]"), (200, "[]"), (200, f"[{good}, {bad}]"), (200, "oops"), (500, "[]")]
    rows = [{"payload_id": i, "source_path": f"p{i}", "pulled_at": PULL, "saved_at": PULL, "http_status": s, "body": b} for i, (s, b) in enumerate(bodies)]
    assessed = assess_payloads(spark.createDataFrame([tuple(r[c] for c in PAYLOADS.names) for r in rows], PAYLOADS))
    outcomes = outcome_rows(assessed)
    loaded = outcomes.where("reason is null").select(*HISTORY_COLUMNS)
    assert loaded.count() == 2
    assert loaded.collect() == accepted_rows(assessed).select(*HISTORY_COLUMNS).collect()
    rejected = sorted(quarantine_rows(outcomes).collect())
    assert [r.payload_id for r in rejected] == [2, 3, 4]
    assert rejected == sorted(quarantine_rows(assessed).collect())
