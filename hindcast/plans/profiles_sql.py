"""DuckDB statements of the history profiles (see ``profiles.py`` and ``locations.py``)."""

from hindcast.plans.snapshots_sql import ISSUE_DATE_SQL, category_sql

PULL_PROFILE_SQL = f"""
select ingested_at, {ISSUE_DATE_SQL} as issue_date, cast(count(*) as bigint) as rows,
       cast(count(distinct location_id) as bigint) as locations,
       min(forecast_date) as first_target, max(forecast_date) as last_target,
       min(forecast_date) < {ISSUE_DATE_SQL} as stale
from forecast_history group by ingested_at
"""

ISSUE_DAY_COVERAGE_SQL = f"""
select location_id, issue_date, cast(count(distinct ingested_at) as bigint) as pulls,
       cast(count(*) as bigint) as rows, coalesce(bool_or(forecast_date = issue_date), false) as has_same_day
from (select *, {ISSUE_DATE_SQL} as issue_date from forecast_history where location_id is not null)
group by 1, 2
"""

PHRASE_FIRST_SEEN_SQL = f"""
select summary_forecast, min(ingested_at) as first_seen_at, max(ingested_at) as last_seen_at,
       cast(count(*) as bigint) as rows, {category_sql('summary_forecast')} as category
from forecast_history where summary_forecast is not null group by summary_forecast
"""

CONDITION_PHRASE_CATEGORIES_SQL = f"""
with cells as (
  select morning_forecast as phrase, false as is_summary from forecast_history
  union all select afternoon_forecast, false from forecast_history
  union all select night_forecast, false from forecast_history
  union all select summary_forecast, true from forecast_history
)
select phrase, {category_sql('phrase')} as category, cast(count(*) as bigint) as cells,
       cast(count_if(is_summary) as bigint) as summary_cells
from cells group by phrase
"""

DEDUPE_HISTORY_SQL = "select distinct * from forecast_history"

RENAMED_LOCATIONS_SQL = """
select location_id, cast(count(distinct location_name) as bigint) as name_count,
       list_sort(list(distinct location_name)) as names,
       min(ingested_at) as first_seen_at, max(ingested_at) as last_seen_at
from forecast_history where location_id is not null and location_name is not null
group by location_id having count(distinct location_name) >= 2
"""

SHARED_NAMES_SQL = """
select location_name, cast(count(distinct location_id) as bigint) as id_count,
       list_sort(list(distinct location_id)) as location_ids
from forecast_history where location_id is not null and location_name is not null
group by location_name having count(distinct location_id) >= 2
"""

LOCATION_DIRECTORY_MISMATCH_SQL = """
with h as (
  select location_id, coalesce(list_sort(list(distinct location_name) filter (where location_name is not null)), []) as history_names
  from forecast_history where location_id is not null group by location_id
)
select h.location_id,
       case when l.location_id is null then 'unknown_id' else 'name_differs' end as reason,
       l.location_name as directory_name, h.history_names
from h left join locations l on h.location_id = l.location_id
where l.location_id is null or not list_contains(h.history_names, l.location_name)
"""

LOCATION_NAME_HISTORY_SQL = """
with s as (
  select distinct location_id, ingested_at, location_name from forecast_history
  where location_id is not null and location_name is not null
), starts as (
  select *, lag(location_name) over (partition by location_id order by ingested_at, location_name) as prev
  from s
)
select location_id, ingested_at as valid_from, location_name,
       lead(ingested_at) over (partition by location_id order by ingested_at, location_name) as valid_to,
       lead(ingested_at) over (partition by location_id order by ingested_at, location_name) is null as is_current
from starts where prev is null or prev <> location_name
"""

STALE_PULL_PROFILE_SQL = f"""
select cast(hour(timezone('UTC', ingested_at) + interval 8 hour) as int) as local_hour,
       cast(count(*) as bigint) as pulls, cast(count_if(stale) as bigint) as stale_pulls,
       count_if(stale) / count(*) as stale_share
from ({PULL_PROFILE_SQL}) group by 1
"""
