"""DuckDB statements of the quality reports (see ``quality.py``)."""

from hindcast.plans.accuracy_sql import FORECAST_ACCURACY_SQL
from hindcast.plans.snapshots_sql import (
    DAILY_CONDITIONS_SQL,
    FORECAST_VINTAGES_SQL,
    ISSUE_DATE_SQL,
    LATEST_FORECAST_SQL,
)

_CATEGORY_LIST = "('Thunderstorms', 'No rain', 'Rain', 'Windy', 'Cloudy', 'Other')"


def _check(relation: str, source: str, column: str, check: str, failing: str) -> str:
    return (
        f"select '{relation}' as relation, '{column}' as column_name, '{check}' as \"check\", "
        f"cast(count_if({failing}) as bigint) as failing_rows, count_if({failing}) = 0 as passed "
        f"from ({source})"
    )


QUALITY_REPORT_SQL = "\nunion all\n".join(
    [
        _check("latest_forecast", LATEST_FORECAST_SQL, "location_id", "not_null", "location_id is null"),
        _check("latest_forecast", LATEST_FORECAST_SQL, "forecast_date", "not_null", "forecast_date is null"),
        _check("latest_forecast", LATEST_FORECAST_SQL, "max_temp", "not_null", "max_temp is null"),
        _check("forecast_vintages", FORECAST_VINTAGES_SQL, "location_id", "not_null", "location_id is null"),
        _check("forecast_vintages", FORECAST_VINTAGES_SQL, "target_date", "not_null", "target_date is null"),
        _check("forecast_vintages", FORECAST_VINTAGES_SQL, "issue_date", "not_null", "issue_date is null"),
        _check("forecast_vintages", FORECAST_VINTAGES_SQL, "lead_time_days", "not_null", "lead_time_days is null"),
        _check("daily_conditions", DAILY_CONDITIONS_SQL, "temp_range", "not_null", "temp_range is null"),
    ]
    + [
        _check(
            "daily_conditions",
            DAILY_CONDITIONS_SQL,
            c,
            "accepted_values",
            f"{c} is not null and {c} not in {_CATEGORY_LIST}",
        )
        for c in ("summary_condition", "morning_condition", "afternoon_condition", "night_condition")
    ]
    + [
        _check("forecast_accuracy", FORECAST_ACCURACY_SQL, "location_id", "not_null", "location_id is null"),
        _check("forecast_accuracy", FORECAST_ACCURACY_SQL, "target_date", "not_null", "target_date is null"),
        _check("forecast_accuracy", FORECAST_ACCURACY_SQL, "lead_time_days", "not_null", "lead_time_days is null"),
        _check(
            "forecast_accuracy",
            FORECAST_ACCURACY_SQL,
            "lead_time_days",
            "accepted_values",
            "lead_time_days is not null and lead_time_days not in (1, 2, 3, 4, 5, 6)",
        ),
    ]
)

_HISTORY_COLUMNS = (
    "location_id", "location_name", "forecast_date", "morning_forecast", "afternoon_forecast",
    "night_forecast", "summary_forecast", "summary_when", "min_temp", "max_temp", "ingested_at",
)

NULL_COUNTS_SQL = "\nunion all\n".join(
    f"select '{c}' as column_name, cast(count_if({c} is null) as bigint) as null_rows, "
    f"cast(count(*) as bigint) as total_rows, count_if({c} is null) / count(*) as null_share "
    f"from forecast_history"
    for c in _HISTORY_COLUMNS
)

UNEXPECTED_SUMMARY_WHEN_SQL = """
select summary_when as value, cast(count(*) as bigint) as rows from forecast_history
where summary_when is not null
  and summary_when not in ('Pagi', 'Petang', 'Malam', 'Tiada', 'Sepanjang hari')
group by 1
"""

CHECK_UNIQUE_SQL = f"""
with v as (
  select {", ".join(_HISTORY_COLUMNS)}, count(*) as copies from forecast_history
  group by all
)
select location_id, forecast_date, ingested_at, cast(sum(copies) as bigint) as rows,
       cast(count(*) as bigint) as versions, count(*) > 1 as conflicting
from v group by location_id, forecast_date, ingested_at having sum(copies) > 1
"""

CHECK_RANGE_SQL = f"""
with l as ({LATEST_FORECAST_SQL})
select location_id, forecast_date, 'max_temp' as column_name, max_temp as value from l
where max_temp < 15 or max_temp > 45
union all
select location_id, forecast_date, 'min_temp', min_temp from l where min_temp < 10 or min_temp > 35
"""

SWAPPED_TEMPERATURES_SQL = """
select location_id, forecast_date, ingested_at, min_temp, max_temp, min_temp - max_temp as gap
from forecast_history where min_temp > max_temp
"""

STALE_ROWS_REPORT_SQL = f"""
select issue_date, cast(count(*) as bigint) as total_rows,
       cast(count_if(forecast_date < issue_date) as bigint) as stale_rows,
       cast(count(distinct case when forecast_date < issue_date then ingested_at end) as bigint) as stale_pulls,
       count_if(forecast_date < issue_date) / count(*) as stale_share
from (select *, {ISSUE_DATE_SQL} as issue_date from forecast_history) group by issue_date
"""

STREAM_PULL_COUNTS_SQL = """
select time_bucket(interval 1 hour, ingested_at) as window_start,
       time_bucket(interval 1 hour, ingested_at) + interval 1 hour as window_end,
       cast(count(*) as bigint) as rows, cast(count(distinct ingested_at) as bigint) as pulls,
       cast(count_if(max_temp is null) as bigint) as null_max_temp
from forecast_history group by 1, 2
"""

STREAM_DEFECT_COUNTS_SQL = f"""
select issue_date, cast(count(*) as bigint) as rows,
       cast(count_if(max_temp is null) as bigint) as null_max_temp,
       cast(count_if(location_id is null) as bigint) as null_location_id,
       cast(count_if(forecast_date < issue_date) as bigint) as stale_rows,
       cast(count_if(min_temp > max_temp) as bigint) as swapped
from (select *, {ISSUE_DATE_SQL} as issue_date from forecast_history) group by issue_date
"""
