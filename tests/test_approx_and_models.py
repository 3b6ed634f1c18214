"""Approximate summaries stay within their stated error; models are assessed on held-out dates."""

import math

import pytest
from pyspark.sql import functions as F

from hindcast import jobs
from hindcast.plans import approx
from hindcast.plans.accuracy import forecast_accuracy
from hindcast.plans.profiles import dedupe_history
from hindcast.sources.tables import scan_history


@pytest.fixture(scope="module")
def history(spark, sf001):
    return scan_history(spark, sf001)


@pytest.fixture(scope="module")
def accuracy_rows(history):
    return forecast_accuracy(history).collect()


def _rank_ok(values, v, q, tol=0.01):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    target = q * n
    return lo - tol * n <= target <= hi + tol * n


def test_lead_error_quantiles(spark, history, accuracy_rows):
    by_lead = {}
    for r in accuracy_rows:
        if r["abs_max_temp_error"] is not None:
            by_lead.setdefault(r["lead_time_days"], []).append(r["abs_max_temp_error"])
    got = approx.approx_lead_error_quantiles(forecast_accuracy(history)).collect()
    assert {r["lead_time_days"] for r in got} == set(by_lead)
    for r in got:
        values = by_lead[r["lead_time_days"]]
        assert r["pairs"] == len(values)
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert r[col] in values
            assert _rank_ok(values, r[col], q)


def test_locations_per_day(history):
    got = approx.approx_locations_per_day(history).collect()
    exact = {
        r["issue_date"]: (r["rows"], r["n"])
        for r in history.withColumn("issue_date", F.to_date(F.from_utc_timestamp("ingested_at", "+08:00")))
        .groupBy("issue_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("location_id").alias("n"))
        .collect()
    }
    assert len(got) == len(exact)
    for r in got:
        rows, n = exact[r["issue_date"]]
        assert r["rows"] == rows
        assert abs(r["approx_locations"] - n) <= 0.05 * n


def test_median_max_temp(history):
    values = {}
    for r in history.where("location_id is not null and max_temp is not null").select("location_id", "max_temp").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in approx.approx_median_max_temp(history).collect():
        v = values[r["location_id"]]
        assert r["values"] == len(v)
        assert _rank_ok(v, r["median_max_temp"], 0.5)


def test_top_phrases(history):
    got = approx.approx_top_phrases(history).collect()
    counts = {r[0]: r[1] for r in history.where("summary_forecast is not null").groupBy("summary_forecast").count().collect()}
    n = sum(counts.values())
    assert len(got) <= 20
    listed = {r["summary_forecast"] for r in got}
    assert {p for p, c in counts.items() if c > n / 20} <= listed
    for r in got:
        assert abs(r["approx_rows"] - counts[r["summary_forecast"]]) <= n / 1000
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))


def test_sampled_estimate_is_a_sample(history, accuracy_rows):
    est = approx.sampled_accuracy_estimate(forecast_accuracy(history)).collect()
    eligible = sum(1 for r in accuracy_rows if r["abs_max_temp_error"] is not None)
    sampled = sum(r["sampled"] for r in est)
    # A 1% Bernoulli sample: within six standard deviations of its expectation.
    sd = math.sqrt(eligible * 0.01 * 0.99)
    assert abs(sampled - 0.01 * eligible) <= 6 * sd
    for r in est:
        assert 0 <= r["est_mae_max"] <= max(x["abs_max_temp_error"] or 0 for x in accuracy_rows)


def test_bias_correction_fits_every_lead(history):
    from hindcast.plans.models import bias_correction_model

    got = bias_correction_model(forecast_accuracy(history)).collect()
    assert got
    for r in got:
        assert r["n_train"] > 0
        assert r["slope"] is not None and r["intercept"] is not None


def test_condition_predictor_holds_out_later_dates(spark, history):
    from hindcast.plans.models import condition_predictor

    scored = forecast_accuracy(history, with_phrase=True)
    got = condition_predictor(scored).collect()
    held_out = scored.where(F.col("target_date") >= F.lit("2025-10-01").cast("date")).count()
    assert sum(r["test_rows"] for r in got) == held_out
    total = sum(r["test_rows"] for r in got)
    model = sum(r["model_accuracy"] * r["test_rows"] for r in got) / total
    chance = 1 / 6
    assert model > chance


def test_clusters_cover_every_location(spark, sf001):
    got = jobs.location_clusters(spark, sf001).collect()
    ids = {r["location_id"] for r in jobs.daily_conditions(spark, sf001).where("location_id is not null").select("location_id").distinct().collect()}
    assert {r["location_id"] for r in got} == ids
    assert {r["cluster"] for r in got} <= set(range(4))


def test_dedupe_keeps_derived_relations(spark, history):
    deduped = dedupe_history(history)
    for plan in (jobs.snap.latest_forecast, jobs.snap.forecast_vintages, jobs.acc.forecast_accuracy):
        a, b = plan(history), plan(deduped)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
