"""The building blocks of the relations, each run on its own over the stored tables.

Every function has the form ``block(spark, tables_dir) -> DataFrame`` and
shows one operator at work on whole tables: a scan, a projection, a filter,
the join, an aggregate, a window, a scalar function or a check.  The full
relations in ``hindcast.jobs`` compose the same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hindcast import jobs
from hindcast.functions import (
    absolute_error,
    classify_columns,
    classify_condition,
    condition_match,
    local_date,
    round_half_away,
    signed_error,
    temp_range,
)
from hindcast.operators.checks import check_relation, violations_accepted_values, violations_not_null
from hindcast.operators.topn import latest_per_key
from hindcast.plans import accuracy as acc
from hindcast.plans import quality, snapshots, stats
from hindcast.schemas import HISTORY
from hindcast.session import ensure_checkpoint_dir, new_work_dir
from hindcast.sources import payloads
from hindcast.sources.tables import read_relation, read_table, scan_history, scan_pruned, sink_append, sink_overwrite


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_history(spark, tables_dir)


def history_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole history table with its eleven columns."""
    return scan_history(spark, tables_dir)


def pruned_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids, names and temperatures only; the Parquet scan reads just these four columns."""
    return scan_pruned(spark, tables_dir)


def typed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved records converted to the history types, listing leaves that do not convert."""
    return payloads.typed_records(read_table(spark, tables_dir, "payloads"))


def append_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the accepted payload rows to a new table twice: appends never deduplicate."""
    target = f"{new_work_dir(spark, 'append')}/forecast_history"
    ensure_checkpoint_dir(spark)
    rows = payloads.ingest_rows(read_table(spark, tables_dir, "payloads")).checkpoint()
    sink_append(rows, target)
    sink_append(rows, target)
    return read_relation(spark, target, HISTORY)


def overwrite_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the location statistics over the same table twice: an overwrite replaces in full."""
    target = f"{new_work_dir(spark, 'overwrite')}/location_stats"
    result = stats.location_stats(_history(spark, tables_dir))
    sink_overwrite(result, target)
    sink_overwrite(result, target)
    return read_relation(spark, target)


def flattened_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved record flattened to history columns, before any validation."""
    return payloads.flatten_all_records(read_table(spark, tables_dir, "payloads"))


def required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records lacking a required key, with the keys they lack."""
    return payloads.missing_fields(read_table(spark, tables_dir, "payloads"))


def snapshot_stamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted payload: the pull instant stamped on its rows (one instant per pull)."""
    return payloads.pull_stamps(read_table(spark, tables_dir, "payloads"))


def not_stale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows whose target date is on or after the local day of their pull."""
    h = snapshots.with_issue_date(_history(spark, tables_dir))
    return h.where(F.col("forecast_date") >= F.col("issue_date"))


def actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead-0 vintages: the same-day forecasts that serve as actuals."""
    return acc.select_actuals(jobs.forecast_vintages(spark, tables_dir))


def predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Advance vintages (lead >= 1, no upper bound)."""
    return acc.select_predictions(jobs.forecast_vintages(spark, tables_dir))


def predictions_with_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions inner-joined to actuals on location and target date."""
    v = jobs.forecast_vintages(spark, tables_dir)
    return acc.select_predictions(v).join(acc.select_actuals(v), ["location_id", "target_date"], "inner")


def _location_groups(spark: SparkSession, tables_dir: str):
    h = scan_pruned(spark, tables_dir).withColumn("temp_range", temp_range())
    return h.groupBy("location_id", "location_name")


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (location_id, location_name), nulls included."""
    return _location_groups(spark, tables_dir).agg(F.count(F.lit(1)).alias("forecast_rows"))


def temperature_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean maximum, minimum and range per (location_id, location_name), each over its own non-nulls."""
    return _location_groups(spark, tables_dir).agg(
        F.avg("max_temp").alias("mean_max_temp"),
        F.avg("min_temp").alias("mean_min_temp"),
        F.avg("temp_range").alias("mean_temp_range"),
    )


def max_temp_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample standard deviation of the maximum per (location_id, location_name)."""
    return _location_groups(spark, tables_dir).agg(F.stddev_samp("max_temp").alias("stddev_max_temp"))


def newest_per_location_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest row per (location_id, forecast_date): the latest forecast."""
    return jobs.latest_forecast(spark, tables_dir)


def newest_per_issue_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest row per (location_id, forecast_date, local issue day), stale rows included."""
    h = snapshots.with_issue_date(_history(spark, tables_dir))
    return latest_per_key(h, snapshots.VINTAGE_KEYS, "ingested_at", snapshots.TIEBREAK_COLUMNS)


def location_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations numbered hottest first by rounded mean maximum."""
    return jobs.location_stats(spark, tables_dir).select("location_id", "location_name", "avg_max_temp", "hotness_rank")


def phrase_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct summary phrase of the history with its category."""
    h = _history(spark, tables_dir).select("summary_forecast").distinct()
    return h.withColumn("category", classify_condition("summary_forecast"))


def pull_issue_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pull instant with its local (UTC+8) issue day."""
    pulls = _history(spark, tables_dir).select("ingested_at").distinct()
    return pulls.withColumn("issue_date", local_date("ingested_at"))


def vintage_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of every vintage with its lead in days."""
    return jobs.forecast_vintages(spark, tables_dir).select("location_id", "target_date", "issue_date", "lead_time_days")


def history_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every history row's temperature range (max minus min, not clamped)."""
    h = _history(spark, tables_dir)
    return h.select("location_id", "forecast_date", "ingested_at", "min_temp", "max_temp", temp_range().alias("temp_range"))


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predictions_with_actuals(spark, tables_dir)


def signed_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted minus actual, for maximum and minimum, per scored forecast."""
    p = _pairs(spark, tables_dir)
    return p.select(
        "location_id",
        "target_date",
        "issue_date",
        signed_error("predicted_max_temp", "actual_max_temp").alias("max_temp_error"),
        signed_error("predicted_min_temp", "actual_min_temp").alias("min_temp_error"),
    )


def absolute_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of the maximum-temperature error per scored forecast."""
    p = _pairs(spark, tables_dir)
    return p.select(
        "location_id",
        "target_date",
        "issue_date",
        absolute_error("predicted_max_temp", "actual_max_temp").alias("abs_max_temp_error"),
    )


def condition_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the predicted and actual categories agree, per scored forecast."""
    p = _pairs(spark, tables_dir)
    return p.select(
        "location_id",
        "target_date",
        "issue_date",
        condition_match("predicted_condition", "actual_condition").alias("condition_correct"),
    )


def rounded_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sample deviation of the maximum per location, raw and rounded to two places."""
    d = max_temp_deviation(spark, tables_dir)
    return d.select(
        "location_id", "location_name", "stddev_max_temp", round_half_away("stddev_max_temp").alias("rounded")
    )


def categorised_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows with a category column for each of the four phrases."""
    h = _history(spark, tables_dir)
    return classify_columns(
        h,
        {
            "morning_condition": "morning_forecast",
            "afternoon_condition": "afternoon_forecast",
            "night_condition": "night_forecast",
            "summary_condition": "summary_forecast",
        },
    )


def missing_max_temp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest forecasts without a maximum temperature: the violations of a not-null check."""
    return violations_not_null(jobs.latest_forecast(spark, tables_dir), "max_temp")


def unexpected_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored leads outside 1 to 6 with their row counts: the violations of an accepted-values check."""
    return violations_accepted_values(jobs.forecast_accuracy(spark, tables_dir), "lead_time_days", range(1, 7))


def daily_conditions_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All declared checks of daily_conditions, evaluated in one pass."""
    return check_relation(jobs.daily_conditions(spark, tables_dir), quality.declared_checks()["daily_conditions"])
