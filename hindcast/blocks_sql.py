"""DuckDB statements of the building blocks (see ``blocks.py``)."""

from hindcast.plans.accuracy_sql import FORECAST_ACCURACY_SQL
from hindcast.plans.quality_sql import QUALITY_REPORT_SQL
from hindcast.plans.snapshots_sql import (
    FORECAST_VINTAGES_SQL,
    ISSUE_DATE_SQL,
    LATEST_FORECAST_SQL,
    category_sql,
)
from hindcast.plans.stats_sql import LOCATION_STATS_SQL
from hindcast.sources.payloads_sql import INGEST_SNAPSHOT_SQL, _HISTORY_SELECT, _OK, _RECORDS, _ASSESSED

_HISTORY = (
    "location_id, location_name, forecast_date, morning_forecast, afternoon_forecast, night_forecast, "
    "summary_forecast, summary_when, min_temp, max_temp, ingested_at"
)

HISTORY_SCAN_SQL = f"select {_HISTORY} from forecast_history"

PRUNED_SCAN_SQL = "select location_id, location_name, min_temp, max_temp from forecast_history"

APPEND_TWICE_SQL = f"select * from ({INGEST_SNAPSHOT_SQL}) union all select * from ({INGEST_SNAPSHOT_SQL})"

OVERWRITE_TWICE_SQL = LOCATION_STATS_SQL

FLATTENED_RECORDS_SQL = f"""
with {_OK}, rec as ({_RECORDS})
select payload_id, cast(record_index as int) as record_index, {_HISTORY_SELECT}
from rec
"""

SNAPSHOT_STAMPS_SQL = f"""
with {_OK}, {_ASSESSED}
select j.payload_id, p.pulled_at as ingested_at, cast(count(r.payload_id) as bigint) as records,
       cast(count(distinct r.pulled_at) as bigint) as instants
from assessed j join payloads p using (payload_id) left join rec r on r.payload_id = j.payload_id
where j.reason is null
group by 1, 2
"""

NOT_STALE_SQL = f"""
select *, {ISSUE_DATE_SQL} as issue_date from forecast_history
where forecast_date >= {ISSUE_DATE_SQL}
"""

ACTUALS_SQL = f"""
select location_id, target_date, min_temp as actual_min_temp, max_temp as actual_max_temp,
       summary_condition as actual_condition
from ({FORECAST_VINTAGES_SQL}) where lead_time_days = 0
"""

PREDICTIONS_SQL = f"""
select location_id, location_name, target_date, issue_date, lead_time_days,
       min_temp as predicted_min_temp, max_temp as predicted_max_temp, summary_condition as predicted_condition
from ({FORECAST_VINTAGES_SQL}) where lead_time_days >= 1
"""

PREDICTIONS_WITH_ACTUALS_SQL = f"""
select p.location_id, p.target_date, p.location_name, p.issue_date, p.lead_time_days,
       p.predicted_min_temp, p.predicted_max_temp, p.predicted_condition,
       a.actual_min_temp, a.actual_max_temp, a.actual_condition
from ({PREDICTIONS_SQL}) p join ({ACTUALS_SQL}) a using (location_id, target_date)
"""

ROW_COUNTS_SQL = """
select location_id, location_name, cast(count(*) as bigint) as forecast_rows
from forecast_history group by 1, 2
"""

TEMPERATURE_MEANS_SQL = """
select location_id, location_name, avg(max_temp) as mean_max_temp, avg(min_temp) as mean_min_temp,
       avg(max_temp - min_temp) as mean_temp_range
from forecast_history group by 1, 2
"""

MAX_TEMP_DEVIATION_SQL = """
select location_id, location_name, stddev_samp(max_temp) as stddev_max_temp
from forecast_history group by 1, 2
"""

NEWEST_PER_LOCATION_DATE_SQL = LATEST_FORECAST_SQL

NEWEST_PER_ISSUE_DAY_SQL = f"""
select {_HISTORY}, issue_date from (
  select *, row_number() over (
      partition by location_id, forecast_date, issue_date
      order by ingested_at desc, location_name asc nulls first, morning_forecast asc nulls first,
               afternoon_forecast asc nulls first, night_forecast asc nulls first,
               summary_forecast asc nulls first, summary_when asc nulls first,
               min_temp asc nulls first, max_temp asc nulls first) as rn
  from (select *, {ISSUE_DATE_SQL} as issue_date from forecast_history)
) where rn = 1
"""

LOCATION_RANKS_SQL = f"select location_id, location_name, avg_max_temp, hotness_rank from ({LOCATION_STATS_SQL})"

PHRASE_CATEGORIES_SQL = f"""
select summary_forecast, {category_sql('summary_forecast')} as category
from (select distinct summary_forecast from forecast_history)
"""

PULL_ISSUE_DAYS_SQL = f"select ingested_at, {ISSUE_DATE_SQL} as issue_date from (select distinct ingested_at from forecast_history)"

VINTAGE_LEADS_SQL = f"select location_id, target_date, issue_date, lead_time_days from ({FORECAST_VINTAGES_SQL})"

HISTORY_RANGES_SQL = """
select location_id, forecast_date, ingested_at, min_temp, max_temp, max_temp - min_temp as temp_range
from forecast_history
"""

SIGNED_ERRORS_SQL = f"""
select location_id, target_date, issue_date, max_temp_error, min_temp_error from ({FORECAST_ACCURACY_SQL})
"""

ABSOLUTE_ERRORS_SQL = f"""
select location_id, target_date, issue_date, abs_max_temp_error from ({FORECAST_ACCURACY_SQL})
"""

CONDITION_MATCHES_SQL = f"""
select location_id, target_date, issue_date, condition_correct from ({FORECAST_ACCURACY_SQL})
"""

ROUNDED_STATISTICS_SQL = f"""
select location_id, location_name, stddev_max_temp, round(stddev_max_temp, 2) as rounded
from ({MAX_TEMP_DEVIATION_SQL})
"""

CATEGORISED_HISTORY_SQL = f"""
select *, {category_sql('morning_forecast')} as morning_condition,
       {category_sql('afternoon_forecast')} as afternoon_condition,
       {category_sql('night_forecast')} as night_condition,
       {category_sql('summary_forecast')} as summary_condition
from forecast_history
"""

MISSING_MAX_TEMP_SQL = f"select * from ({LATEST_FORECAST_SQL}) where max_temp is null"

UNEXPECTED_LEADS_SQL = f"""
select lead_time_days as value, cast(count(*) as bigint) as rows from ({FORECAST_ACCURACY_SQL})
where lead_time_days is not null and lead_time_days not in (1, 2, 3, 4, 5, 6) group by 1
"""

DAILY_CONDITIONS_CHECKS_SQL = f"select * from ({QUALITY_REPORT_SQL}) where relation = 'daily_conditions'"
