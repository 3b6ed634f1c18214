"""Accuracy figures kept by differences equal those computed anew, whatever arrives and how often."""

import datetime as dt
import random

from hindcast.plans.accuracy import accuracy_by_lead, forecast_accuracy
from hindcast.plans.approx import approx_locations_by_period, location_sketches
from hindcast.plans.restatement import accuracy_restatement, restate
from hindcast.schemas import HISTORY
from hindcast.session import new_work_dir


def history(spark, seed, rows=400):
    rng = random.Random(seed)

    def row():
        pulled = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=rng.randrange(0, 24 * 6, 4))
        day = dt.date(2025, 3, 1) + dt.timedelta(days=rng.randrange(9))
        phrase = rng.choice(["Hujan", "Tiada hujan", "Ribut petir", None])
        temperature = rng.choice([30, 31, 33, None])
        values = {"location_id": rng.choice(["Ds1", "Ds2", "Ds3", None]), "location_name": "X", "forecast_date": rng.choice([day, day, None]),
                  "summary_forecast": phrase, "min_temp": 24, "max_temp": temperature, "ingested_at": pulled}
        return tuple(values.get(c) for c in HISTORY.names)

    return spark.createDataFrame([row() for _ in range(rows)], HISTORY)


def test_figures_follow_replaced_forecasts(spark):
    target = new_work_dir(spark, "figures")
    batches = [history(spark, seed).cache() for seed in (1, 2, 3)]
    known = None
    for number, batch in enumerate(batches):
        known = batch if known is None else known.unionByName(batch)
        restate(batch, number, target)
        found = {r.lead_time_days: r for r in accuracy_restatement(spark, target).collect()}
        expected = {r.lead_time_days: r for r in accuracy_by_lead(forecast_accuracy(known)).collect()}
        assert found.keys() == expected.keys() and len(found) > 4
        for lead, r in expected.items():
            f = found[lead]
            assert (f.pairs_final, f.mae_max_final, f.match_rate_final) == (r.pairs, r.mae_max, r.match_rate)
    key = lambda r: (r.location_id, r.target_date, r.issue_date)
    score = lambda r: (r.max_temp_error, r.condition_correct)
    first, last = ({key(r): r for r in forecast_accuracy(h).collect()} for h in (batches[0], known))
    moved = [last[k].lead_time_days for k in first if score(first[k]) != score(last[k])]
    assert moved and {lead: r.restated for lead, r in found.items()} == {lead: moved.count(lead) for lead in found}
    # The same rows again, under a new number and under their own, as after a stop.
    before = sorted(found.values())
    restate(batches[1], 3, target)
    restate(batches[2], 2, target)
    assert sorted(accuracy_restatement(spark, target).collect()) == before


def test_stored_sketches_count_any_period(spark):
    day = lambda n: dt.datetime(2025, 3, n, 3, tzinfo=dt.timezone.utc)
    rows = [(f"L{i}", day(n)) for n in (1, 2, 5) for i in range(1000 * n, 1000 * n + 1500)]
    sketches = location_sketches(spark.createDataFrame(rows, "location_id string, ingested_at timestamp"))
    found = {r.last_day.day: (r.days_pulled, r.approx_locations) for r in approx_locations_by_period(sketches, days=4).collect()}
    assert {d: n for d, (n, _) in found.items()} == {1: 1, 2: 2, 5: 2}
    for d, exact in {1: 1500, 2: 2500, 5: 3000}.items():
        assert abs(found[d][1] - exact) < 0.05 * exact
