"""Properties: results do not depend on session time zone, partitioning or repeated loads; plans stay lean."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from hindcast import jobs
from hindcast.plans import ingest, refresh
from hindcast.plans.accuracy import forecast_accuracy
from hindcast.plans.locations import location_identity_groups
from hindcast.plans.quality import quality_report
from hindcast.plans.snapshots import daily_conditions, forecast_vintages, latest_forecast
from hindcast.plans.stats import location_stats
from hindcast.schemas import HISTORY, LATEST_BY_MONTH, LOCATIONS
from hindcast.sources.payloads import ingest_rows
from hindcast.sources.tables import read_relation, read_table, scan_history, sink_append, sink_overwrite


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def history(spark, sf0001):
    return scan_history(spark, sf0001)


@pytest.mark.parametrize("plan", [latest_forecast, forecast_vintages, daily_conditions, forecast_accuracy])
def test_session_time_zone_does_not_matter(spark, history, plan):
    utc = plan(history).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        la = plan(history).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(map(str, utc)) == sorted(map(str, la))


def test_partition_count_does_not_matter(spark, history):
    base = forecast_accuracy(history).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = forecast_accuracy(history.repartition(5)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(str, base)) == sorted(map(str, other))


def test_appending_twice(spark, history):
    twice = history.unionByName(history)
    for plan in (latest_forecast, forecast_vintages, daily_conditions, forecast_accuracy):
        _same(plan(history), plan(twice))
    once = {r["location_id"]: r["forecast_rows"] for r in location_stats(history).collect()}
    doubled = {r["location_id"]: r["forecast_rows"] for r in location_stats(twice).collect()}
    assert doubled == {k: 2 * v for k, v in once.items()}


def test_accuracy_plan_is_one_scan_and_one_shuffle(history):
    plan = forecast_accuracy(history)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "WindowGroupLimit" in plan
    assert "morning_forecast" not in plan.split("ReadSchema")[1] if "ReadSchema" in plan else True
    assert "EvalPython" not in plan


def test_scan_is_pruned(spark, sf0001):
    from hindcast import blocks

    plan = blocks.temperature_means(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "summary_forecast" not in schema and "max_temp" in schema


def test_sinks(spark):
    work = tempfile.mkdtemp(prefix="sink-")
    df = spark.range(5).withColumnRenamed("id", "x")
    assert sink_append(df, f"{work}/t") == 5
    assert sink_append(df, f"{work}/t") == 5
    assert read_relation(spark, f"{work}/t").count() == 10
    assert sink_overwrite(df, f"{work}/t") == 5
    assert read_relation(spark, f"{work}/t").count() == 5


def test_reload_and_upsert_are_idempotent(spark, sf0001, history):
    payloads = read_table(spark, sf0001, "payloads")
    batch = ingest_rows(payloads)
    work = tempfile.mkdtemp(prefix="reload-")
    target = f"{work}/history"
    ingest.store_history_by_issue_day(history, target)
    ingest.reload_issue_days(batch, target)
    first = ingest.read_history_by_issue_day(spark, target).collect()
    ingest.reload_issue_days(batch, target)
    second = ingest.read_history_by_issue_day(spark, target).collect()
    assert sorted(map(str, first)) == sorted(map(str, second))
    latest = f"{work}/latest"
    ingest.store_latest_forecast(history, latest)
    ingest.upsert_latest_forecast(spark, batch, latest)
    once = ingest.read_latest_table(spark, latest).collect()
    ingest.upsert_latest_forecast(spark, batch, latest)
    again = ingest.read_latest_table(spark, latest)
    assert sorted(map(str, once)) == sorted(map(str, again.collect()))
    _same(again, latest_forecast(history.unionByName(batch)))


def test_resume_twice_loads_nothing_new(spark, sf0001):
    from hindcast.plans.refresh import new_run_log

    payloads = read_table(spark, sf0001, "payloads")
    runs = read_table(spark, sf0001, "load_runs")
    work = tempfile.mkdtemp(prefix="resume-")
    first = ingest.resume_ingest(payloads, runs, f"{work}/h", f"{work}/runs", f"{work}/q")
    assert first.rows_written > 0
    log = new_run_log(spark, runs, f"{work}/runs")
    second = ingest.resume_ingest(payloads, log, f"{work}/h", f"{work}/runs2", f"{work}/q")
    # Rejected payloads stay pending (their attempt failed), but they load no rows.
    assert second.rows_written == 0


def test_a_load_stopped_before_its_log_is_not_repeated(spark, sf0001, monkeypatch):
    payloads = read_table(spark, sf0001, "payloads")
    runs = read_table(spark, sf0001, "load_runs")
    work = tempfile.mkdtemp(prefix="stopped-")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(ingest, "_log_attempts", stop)
        with pytest.raises(RuntimeError):
            ingest.resume_ingest(payloads, runs, f"{work}/h", f"{work}/runs", f"{work}/q")
    again = ingest.resume_ingest(payloads, runs, f"{work}/h", f"{work}/runs", f"{work}/q")
    assert again.rows_written == 0
    pending = ingest.pending_payloads(payloads, runs)
    _same(read_relation(spark, f"{work}/h", HISTORY), ingest_rows(pending))
    assert read_relation(spark, f"{work}/runs").count() == pending.count()


def test_merging_reads_only_the_touched_months(spark, history):
    target = f"{tempfile.mkdtemp(prefix='months-')}/latest"
    ingest.store_latest_forecast(history, target)
    months = [dt.date(2025, 6, 1), None]
    current = read_relation(spark, target, LATEST_BY_MONTH).where(ingest._in_months(months))
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert "target_month" in plan[plan.index("PartitionFilters") :].split("]")[0]


def test_daily_run_stores_all_relations(spark, sf0001, history):
    payloads = read_table(spark, sf0001, "payloads")
    work = tempfile.mkdtemp(prefix="daily-")
    steps = refresh.daily_refresh(
        spark,
        refresh.RefreshTables(
            base_history=f"{sf0001}/forecast_history.parquet",
            payloads=payloads,
            load_runs=read_table(spark, sf0001, "load_runs"),
            loaded_history=f"{work}/loaded",
            new_runs=f"{work}/runs",
            quarantine=f"{work}/quarantine",
            output_dir=work,
        ),
    )
    assert steps.count() == 8
    whole = history.unionByName(read_relation(spark, f"{work}/loaded", HISTORY))
    for name, expected in refresh.derived_relations(whole).items():
        _same(read_relation(spark, f"{work}/{name}"), expected)
    _same(read_relation(spark, f"{work}/quality_report"), quality_report(whole))


def test_replace_with_deduplicated(spark, history):
    work = tempfile.mkdtemp(prefix="dedupe-")
    target = f"{work}/history"
    sink_overwrite(history.unionByName(history), target)
    ingest.replace_with_deduplicated(spark, target)
    _same(read_relation(spark, target, HISTORY), history.dropDuplicates())


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_name = {}
    for i, name in pairs:
        by_name.setdefault(name, []).append(i)
    for ids in by_name.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_identity_groups_against_union_find(spark):
    # Made-up ids and names; NBSP, case and spacing variants must link.
    hist = [
        ("L1", "Kota Baru"), ("L2", "kota  baru"), ("L3", "Pekan"), ("L4", "PEKAN "),
        ("L4", "Teluk"), ("L5", "teluk"), ("L6", "Sendiri"), ("L7", None), (None, "Pekan"),
    ]
    listed = [("L8", "Kota Baru "), ("L9", "Lain")]
    h = spark.createDataFrame(
        [(i, n, dt.date(2025, 1, 1), None, None, None, None, None, None, None, dt.datetime(2025, 1, 1)) for i, n in hist],
        HISTORY,
    )
    loc = spark.createDataFrame([(i, n, "town", "NA", dt.datetime(2025, 1, 1)) for i, n in listed], LOCATIONS)
    got = {r["location_id"]: (r["group_id"], r["group_size"]) for r in location_identity_groups(h, loc).collect()}

    def norm(s):
        return " ".join(s.split()).lower()

    pairs = [(i, norm(n)) for i, n in hist + listed if i is not None and n is not None]
    nodes = {i for i, _ in hist + listed if i is not None}
    want = _union_find(pairs, nodes)
    sizes = {}
    for g in want.values():
        sizes[g] = sizes.get(g, 0) + 1
    assert got == {n: (g, sizes[g]) for n, g in want.items()}


def test_declared_checks_match_quality_report(spark, odd):
    declared = {r["check_id"]: r for r in jobs.declared_checks_report(spark, odd).collect()}
    report = {(r["relation"], r["column_name"], r["check"]): r["failing_rows"] for r in jobs.quality_report(spark, odd).collect()}
    specs = read_table(spark, odd, "check_specs").collect()
    assert set(declared) == {s["check_id"] for s in specs}
    for s in specs:
        key = (s["relation"], s["columns"][0], s["check_type"])
        comparable = s["check_type"] == "not_null" or (
            s["check_type"] == "accepted_values" and s["accepted_values"] is not None
        )
        if comparable and key in report:
            assert declared[s["check_id"]]["failing_rows"] == report[key], s
    latest = jobs.latest_forecast(spark, odd)
    unique = [s for s in specs if s["check_type"] == "unique" and s["relation"] == "latest_forecast"][0]
    assert declared[unique["check_id"]]["failing_rows"] == 0
    rng = [s for s in specs if s["check_type"] == "range" and s["columns"] == ["max_temp"]][0]
    bad = latest.where((F.col("max_temp") < rng["min_value"]) | (F.col("max_temp") > rng["max_value"])).count()
    assert declared[rng["check_id"]]["failing_rows"] == bad
