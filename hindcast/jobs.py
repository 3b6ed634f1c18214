"""One entry point per relation or report: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding the stored tables as ``<name>.parquet``
(forecast_history, payloads, load_runs, locations, state_regions,
check_specs).  Each job reads what it needs with the fixed schemas and
returns a lazy DataFrame; jobs that maintain a table write it under the
session's shared folder (``hindcast.session.shared_dir``) and return what
they wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hindcast.plans import accuracy as acc
from hindcast.plans import snapshots as snap
from hindcast.plans import locations as locs
from hindcast.plans import approx, ingest, models, profiles, quality, stats, transit
from hindcast.schemas import HISTORY
from hindcast.session import new_work_dir
from hindcast.sources import payloads, runlog
from hindcast.sources.tables import read_relation, read_table, scan_history, sink_overwrite


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history table of ``tables_dir``."""
    return scan_history(spark, tables_dir)


def _regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """location_id -> region through the location list and the state table."""
    return acc.region_map(
        read_table(spark, tables_dir, "locations"), read_table(spark, tables_dir, "state_regions")
    )


# -- snapshots ---------------------------------------------------------------

def latest_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest forecast for each location and target date across all pulls."""
    return snap.latest_forecast(_history(spark, tables_dir))


def forecast_vintages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One forecast per location, target date and local issue day, with lead and summary category."""
    return snap.forecast_vintages(_history(spark, tables_dir))


def daily_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest forecast per location and date with temperature range and four phrase categories."""
    return snap.daily_conditions(_history(spark, tables_dir))


def forecast_as_of(spark: SparkSession, tables_dir: str, as_of: str = "2025-07-01 00:00:00+00:00") -> DataFrame:
    """The latest forecast as it was known at instant ``as_of`` (UTC)."""
    return snap.forecast_as_of(_history(spark, tables_dir), as_of)


# -- accuracy ----------------------------------------------------------------

def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every advance forecast scored against the same-day forecast of its location and date."""
    return acc.forecast_accuracy(_history(spark, tables_dir))


def accuracy_by_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error and condition hit rate per lead time."""
    return acc.accuracy_by_lead(forecast_accuracy(spark, tables_dir))


def accuracy_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error and hit rate per target date, all leads together."""
    return acc.accuracy_trend(forecast_accuracy(spark, tables_dir))


def accuracy_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error and hit rate per location, with the lead it is forecast worst at."""
    return acc.accuracy_by_location(forecast_accuracy(spark, tables_dir))


def rolling_accuracy_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day rolling accuracy per region and target date."""
    return acc.rolling_accuracy_by_region(forecast_accuracy(spark, tables_dir), _regions(spark, tables_dir))


def accuracy_by_region_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy per region and lead time."""
    return acc.accuracy_by_region_lead(forecast_accuracy(spark, tables_dir), _regions(spark, tables_dir))


def accuracy_by_location_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy per kind of place and lead time."""
    return acc.accuracy_by_location_type(forecast_accuracy(spark, tables_dir), read_table(spark, tables_dir, "locations"))


def lead_skill_by_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error and hit rate per lead and actual weather category."""
    return acc.lead_skill_by_condition(forecast_accuracy(spark, tables_dir))


def condition_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of predicted against actual category per lead, with their share of the lead."""
    return acc.condition_confusion(forecast_accuracy(spark, tables_dir))


def bias_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean signed errors per target month and lead, and the share of too-warm forecasts."""
    return acc.bias_by_month(forecast_accuracy(spark, tables_dir))


def rain_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lead and predicted category: how often rain or storm followed, and the hit rate."""
    return acc.rain_reliability(forecast_accuracy(spark, tables_dir))


def forecast_consensus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mean of all advance forecasts of a day, scored against its actual."""
    return acc.forecast_consensus(forecast_accuracy(spark, tables_dir))


def missing_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target days with advance forecasts but no same-day forecast to score them against."""
    return acc.missing_actuals(forecast_vintages(spark, tables_dir))


def vintage_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per location and target date with the max-temperature forecast at leads 0 to 6."""
    return acc.vintage_matrix(forecast_vintages(spark, tables_dir))


def forecast_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each day's forecast changed from one issue day to the next."""
    return acc.forecast_revisions(forecast_vintages(spark, tables_dir))


def skill_vs_persistence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advance-forecast error against assuming the issue day's own weather repeats."""
    return acc.skill_vs_persistence(forecast_accuracy(spark, tables_dir), forecast_vintages(spark, tables_dir))


# -- statistics --------------------------------------------------------------

def mean_max_temp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard series: mean maximum temperature by location name and by date."""
    return stats.mean_max_temp(latest_forecast(spark, tables_dir))


def temperature_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest forecasts more than three deviations from their location's usual maximum."""
    return stats.temperature_outliers(latest_forecast(spark, tables_dir))


def hottest_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three hottest locations of every forecast date."""
    return stats.hottest_per_day(latest_forecast(spark, tables_dir))


def state_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state and date: mean temperatures and share of locations expecting storms."""
    return stats.state_daily_summary(daily_conditions(spark, tables_dir), read_table(spark, tables_dir, "locations"))


def regional_climatology(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly forecast climate per region."""
    return stats.regional_climatology(daily_conditions(spark, tables_dir), _regions(spark, tables_dir))


def condition_by_time_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each weather category per region and part of day, to see when storms and rain are expected."""
    return stats.condition_by_time_of_day(daily_conditions(spark, tables_dir), _regions(spark, tables_dir))


def heat_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of three or more consecutive hot days per location."""
    return stats.heat_streaks(latest_forecast(spark, tables_dir))


def wet_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of three or more consecutive rainy or stormy days per location."""
    return stats.wet_spells(daily_conditions(spark, tables_dir))


def temp_range_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many latest forecasts have each temperature range, negatives included."""
    return stats.temp_range_distribution(daily_conditions(spark, tables_dir))


def location_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics per location, written over the statistics table, then read back."""
    target = f"{new_work_dir(spark, 'location-stats')}/location_stats"
    stats.write_location_stats(_history(spark, tables_dir), target)
    return read_relation(spark, target)


# -- quality -----------------------------------------------------------------

def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sixteen declared checks over the four derived relations."""
    return quality.quality_report(_history(spark, tables_dir))


def declared_checks_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every check of the check table, run against its relation."""
    return quality.declared_checks_report(_history(spark, tables_dir), read_table(spark, tables_dir, "check_specs"))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows lacking each history column."""
    return quality.null_counts(_history(spark, tables_dir))


def unexpected_summary_when(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Part-of-day values outside the allowed set, with row counts."""
    return quality.unexpected_summary_when(_history(spark, tables_dir))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History keys recorded more than once, exact repeats apart from conflicting versions."""
    return quality.check_unique(_history(spark, tables_dir))


def check_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-forecast temperatures outside plausible bounds."""
    return quality.check_range(latest_forecast(spark, tables_dir))


def swapped_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows whose minimum exceeds the maximum."""
    return quality.swapped_temperatures(_history(spark, tables_dir))


def stale_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local issue day, rows that forecast a day already past when pulled."""
    return quality.stale_rows_report(_history(spark, tables_dir))


# -- profiles and locations --------------------------------------------------

def pull_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per pull: size, locations and span of target dates."""
    return profiles.pull_profile(_history(spark, tables_dir))


def issue_day_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location and issue day: pulls, rows and whether a same-day forecast exists."""
    return profiles.issue_day_coverage(_history(spark, tables_dir))


def stale_pull_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local hour of pulling, how many pulls still carried the previous day."""
    return profiles.stale_pull_profile(_history(spark, tables_dir))


def phrase_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each summary phrase first and last appeared, with its category."""
    return profiles.phrase_first_seen(_history(spark, tables_dir))


def condition_phrase_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct phrase of the four phrase columns, its category and frequency."""
    return profiles.condition_phrase_categories(_history(spark, tables_dir))


def renamed_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids recorded under two or more names."""
    return locs.renamed_locations(_history(spark, tables_dir))


def shared_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names used by two or more ids."""
    return locs.shared_names(_history(spark, tables_dir))


def location_directory_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History ids missing from the location list or listed under a name never seen."""
    return locs.location_directory_mismatch(_history(spark, tables_dir), read_table(spark, tables_dir, "locations"))


def location_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One version per unbroken stretch of a location's name."""
    return locs.location_name_history(_history(spark, tables_dir))


def location_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids linked through shared normalised names, grouped."""
    return locs.location_identity_groups(_history(spark, tables_dir), read_table(spark, tables_dir, "locations"))


def dedupe_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the history as a table of this run, replace that by its distinct rows, and read it back."""
    target = f"{new_work_dir(spark, 'dedupe-history')}/forecast_history"
    sink_overwrite(_history(spark, tables_dir), target)
    ingest.replace_with_deduplicated(spark, target)
    return read_relation(spark, target, HISTORY)


# -- payloads and loads ------------------------------------------------------

def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved-response table of ``tables_dir``."""
    return read_table(spark, tables_dir, "payloads")


def scan_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved record with each leaf as text, without validation."""
    return payloads.scan_payloads(_payloads(spark, tables_dir))


def payload_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved response a load must reject, with the first reason."""
    return payloads.payload_defects(_payloads(spark, tables_dir))


def limit_records(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` records of each saved response, assessed on the cut array only."""
    return payloads.limit_records(_payloads(spark, tables_dir), n)


def unknown_payload_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields in saved responses that the history does not know."""
    return payloads.unknown_payload_fields(_payloads(spark, tables_dir))


def duplicate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses saved more than once."""
    return payloads.duplicate_payloads(_payloads(spark, tables_dir))


def late_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses that reached storage more than a day after their pull."""
    return payloads.late_payloads(_payloads(spark, tables_dir))


def load_run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per saved response: attempts, latest status, and whether it still needs loading."""
    return runlog.load_run_status(_payloads(spark, tables_dir), read_table(spark, tables_dir, "load_runs"))


def ingest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted response: how many of its records the history holds."""
    return ingest.ingest_reconciliation(_payloads(spark, tables_dir), _history(spark, tables_dir))


def ingest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all saved payloads into a new history table; returns the rows it appended."""
    work = new_work_dir(spark, "ingest-snapshot")
    ingest.ingest_snapshot(_payloads(spark, tables_dir), f"{work}/forecast_history", f"{work}/quarantine")
    return read_relation(spark, f"{work}/forecast_history", HISTORY)


def resume_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the payloads the run log shows as not yet loaded; returns the rows appended."""
    work = new_work_dir(spark, "resume-ingest")
    ingest.resume_ingest(
        _payloads(spark, tables_dir),
        read_table(spark, tables_dir, "load_runs"),
        f"{work}/forecast_history",
        f"{work}/load_runs",
        f"{work}/quarantine",
    )
    return read_relation(spark, f"{work}/forecast_history", HISTORY)


def reload_issue_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the history by issue day, reload the days the payloads cover, return the table."""
    target = f"{new_work_dir(spark, 'reload-issue-days')}/forecast_history"
    ingest.store_history_by_issue_day(_history(spark, tables_dir), target)
    ingest.reload_issue_days(payloads.ingest_rows(_payloads(spark, tables_dir)), target)
    return ingest.read_history_by_issue_day(spark, target)


def upsert_latest_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store latest_forecast, merge the payloads' rows into it by key, return the table."""
    target = f"{new_work_dir(spark, 'upsert-latest')}/latest_forecast"
    ingest.store_latest_forecast(_history(spark, tables_dir), target)
    ingest.upsert_latest_forecast(spark, payloads.ingest_rows(_payloads(spark, tables_dir)), target)
    return ingest.read_latest_table(spark, target)


# -- streaming ---------------------------------------------------------------

def ingest_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the saved payloads into a new history table until caught up; return the table."""
    from hindcast.streaming import ingest as stream_ingest

    work = new_work_dir(spark, "ingest-incremental")
    stream_ingest.ingest_incremental(
        spark, tables_dir, f"{work}/forecast_history", f"{work}/quarantine", f"{work}/_checkpoint", name="payloads"
    )
    return stream_ingest.read_loaded_history(spark, f"{work}/forecast_history")


def stream_latest_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the latest forecast from a stream of history rows; return the table."""
    from hindcast.streaming import maintained

    work = new_work_dir(spark, "stream-latest")
    maintained.stream_latest_forecast(spark, tables_dir, f"{work}/latest", f"{work}/_checkpoint", name="forecast_history")
    return maintained.read_stream_latest(spark, f"{work}/latest")


def stream_pull_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain hourly pull counts from a stream of history rows; return the table."""
    from hindcast.streaming import maintained

    work = new_work_dir(spark, "stream-pull-counts")
    maintained.stream_pull_counts(spark, tables_dir, f"{work}/counts", f"{work}/_checkpoint", name="forecast_history")
    return maintained.read_pull_counts(spark, f"{work}/counts")


def stream_overdue_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream saved responses and the loader's log to alert to responses not loaded within a day; return the alerts."""
    from hindcast.streaming import overdue

    work = new_work_dir(spark, "overdue-loads")
    overdue.watch_loads(spark, tables_dir, f"{work}/verdicts", f"{work}/_checkpoint", payloads="payloads", load_runs="load_runs")
    overdue.raise_alerts(spark, f"{work}/verdicts", f"{work}/alerts")
    return overdue.read_overdue(spark, f"{work}/verdicts", f"{work}/alerts")


def stream_defect_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain defect counts per issue day from a stream of history rows; return the table."""
    from hindcast.streaming import maintained

    work = new_work_dir(spark, "stream-defects")
    maintained.stream_defect_counts(spark, tables_dir, f"{work}/counts", f"{work}/_checkpoint", name="forecast_history")
    return maintained.read_defect_counts(spark, f"{work}/counts")


def stream_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain forecast accuracy from a stream of history rows; return the table."""
    from hindcast.streaming import accuracy as stream_acc

    work = new_work_dir(spark, "stream-accuracy")
    stream_acc.stream_accuracy(spark, tables_dir, f"{work}/accuracy", f"{work}/_checkpoint", name="forecast_history")
    return stream_acc.read_stream_accuracy(spark, f"{work}/accuracy")


# -- approximate summaries and models -----------------------------------------

def approx_lead_error_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the absolute error per lead."""
    return approx.approx_lead_error_quantiles(forecast_accuracy(spark, tables_dir))


def approx_locations_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct locations pulled per local issue day."""
    return approx.approx_locations_per_day(_history(spark, tables_dir))


def approx_locations_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store one sketch of locations per issue day and merge seven at a time into weekly counts."""
    target = f"{new_work_dir(spark, 'location-sketches')}/by_day"
    approx.location_sketches(_history(spark, tables_dir)).write.parquet(target)
    return approx.approx_locations_by_period(spark.read.parquet(target))


def approx_median_max_temp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median maximum temperature per location."""
    return approx.approx_median_max_temp(_history(spark, tables_dir))


def approx_top_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent summary phrases."""
    return approx.approx_top_phrases(_history(spark, tables_dir))


def sampled_accuracy_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute error per lead estimated from a 1% sample of scored forecasts."""
    return approx.sampled_accuracy_estimate(forecast_accuracy(spark, tables_dir))


def bias_correction_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-lead linear correction of advance maxima, fitted before and scored after a date."""
    return models.bias_correction_model(forecast_accuracy(spark, tables_dir))


def condition_predictor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A category predictor trained on earlier and judged on later target dates."""
    return models.condition_predictor(acc.forecast_accuracy(_history(spark, tables_dir), with_phrase=True))


def location_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Climate clusters of locations from their forecast temperatures and wet-day share."""
    return models.location_clusters(daily_conditions(spark, tables_dir))


def accuracy_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish accuracy from the responses saved in time, add the late ones, and return how far the figures moved."""
    from hindcast.plans import restatement

    target = new_work_dir(spark, "accuracy-figures")
    saved = _payloads(spark, tables_dir)
    for batch, late in enumerate((False, True)):
        restatement.restate_payloads(saved.where(restatement.saved_late() == late), batch, target)
    return restatement.accuracy_restatement(spark, target)


# -- views and the daily run ---------------------------------------------------

def publish_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the history and its derived relations as views; return their sizes read through SQL."""
    from hindcast.plans import refresh

    names = refresh.publish_derived_views(_history(spark, tables_dir))
    return refresh.view_summary(spark, names)


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One daily run over the stored tables, writing under a new folder; returns its step report."""
    from hindcast.plans import refresh

    work = new_work_dir(spark, "daily-refresh")
    tables = refresh.RefreshTables(
        base_history=f"{tables_dir.rstrip('/')}/forecast_history.parquet",
        payloads=_payloads(spark, tables_dir),
        load_runs=read_table(spark, tables_dir, "load_runs"),
        loaded_history=f"{work}/loaded_history",
        new_runs=f"{work}/load_runs",
        quarantine=f"{work}/quarantine",
        output_dir=f"{work}/derived",
    )
    return refresh.daily_refresh(spark, tables)


def warehouse_tables(spark: SparkSession, tables_dir: str, raw: str | None = None, derived: str | None = None) -> DataFrame:
    """Load the history and all saved payloads into named tables and rebuild the results; return what each table holds.

    ``raw`` and ``derived`` are the namespaces; by default each run makes two of its own.
    """
    from hindcast.plans import warehouse

    run = uuid.uuid4().hex[:12]
    names = warehouse.load_warehouse(
        _history(spark, tables_dir), _payloads(spark, tables_dir), raw or f"raw_{run}", derived or f"derived_{run}"
    )
    return warehouse.table_summary(spark, names)


# -- vehicle positions and the timetable ---------------------------------------


def ingest_vehicle_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the live feed into a table that holds every usable report once; return the table."""
    from hindcast.streaming import transit as feed

    work = new_work_dir(spark, "vehicle-reports")
    feed.ingest_vehicle_positions(
        spark, tables_dir, f"{work}/reports", f"{work}/rejected", f"{work}/_checkpoint", name="vehicle_positions"
    )
    return feed.read_reports(spark, f"{work}/reports")


def stream_stop_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the live feed against the timetable to find when each trip reached each stop; return the table."""
    from hindcast.streaming import transit as feed

    work = new_work_dir(spark, "stop-arrivals")
    timetable = [read_table(spark, tables_dir, name) for name in ("transit_stop_times", "transit_stops")]
    feed.stream_stop_arrivals(spark, tables_dir, *timetable, f"{work}/arrivals", f"{work}/_checkpoint", name="vehicle_positions")
    return feed.read_arrivals(spark, f"{work}/arrivals")


def stream_vehicle_silences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the live feed to notice vehicles that stop reporting for over ten minutes; return all silences."""
    from hindcast.streaming import silences

    work = new_work_dir(spark, "vehicle-presence")
    silences.stream_vehicle_silences(spark, tables_dir, f"{work}/spans", f"{work}/_checkpoint", name="vehicle_positions")
    return silences.read_silences(spark, f"{work}/spans")


def _arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = [read_table(spark, tables_dir, name) for name in ("vehicle_positions", "transit_stop_times", "transit_stops")]
    return transit.stop_arrivals(*tables)


def unserved_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that were due on a day but that no vehicle reported running."""
    return transit.unserved_trips(read_table(spark, tables_dir, "transit_trips"), read_table(spark, tables_dir, "vehicle_positions"))


def transit_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delays and punctuality of every route by hour of the timetable."""
    stop_times, trips = read_table(spark, tables_dir, "transit_stop_times"), read_table(spark, tables_dir, "transit_trips")
    return transit.transit_reliability(_arrivals(spark, tables_dir), stop_times, trips)


def positions_at_due_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each running trip's vehicle was whenever it was due at a stop."""
    tables = [read_table(spark, tables_dir, name) for name in ("vehicle_positions", "transit_stop_times", "transit_stops")]
    return transit.positions_at_due_times(*tables)


def bunched_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips of one route that reached a stop at most five minutes apart."""
    return transit.bunched_trips(_arrivals(spark, tables_dir), read_table(spark, tables_dir, "transit_trips"))


def arrival_predictions(spark: SparkSession, tables_dir: str, since: str = "2025-09-15") -> DataFrame:
    """When runs from ``since`` on were expected at their remaining stops, ten minutes after they should have left."""
    arrivals = _arrivals(spark, tables_dir).where(F.col("service_date") >= F.lit(since).cast("date"))
    return transit.arrival_predictions(arrivals, read_table(spark, tables_dir, "transit_stop_times"))
