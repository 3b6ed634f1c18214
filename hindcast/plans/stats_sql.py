"""DuckDB statements of the statistics and climate summaries (see ``stats.py``)."""

from hindcast.plans.accuracy_sql import REGION_MAP_SQL
from hindcast.plans.snapshots_sql import DAILY_CONDITIONS_SQL, LATEST_FORECAST_SQL


def _rounded_mean(total: str, count: str) -> str:
    # Exact half-away-from-zero rounding of an integer mean to two places.
    return (
        f"case when {count} = 0 then null else sign({total}) * "
        f"((200 * abs({total}) + {count}) // (2 * {count})) / 100.0 end"
    )


LOCATION_STATS_SQL = f"""
with g as (
  select location_id, location_name, count(*) as forecast_rows,
         sum(max_temp) as s_max, count(max_temp) as n_max, stddev_samp(max_temp) as sd_max,
         sum(min_temp) as s_min, count(min_temp) as n_min,
         sum(max_temp - min_temp) as s_rng, count(max_temp - min_temp) as n_rng
  from forecast_history group by 1, 2
), r as (
  select location_id, location_name, cast(forecast_rows as bigint) as forecast_rows,
         cast({_rounded_mean('s_max', 'n_max')} as double) as avg_max_temp,
         round(sd_max, 2) as stddev_max_temp,
         cast({_rounded_mean('s_min', 'n_min')} as double) as avg_min_temp,
         cast({_rounded_mean('s_rng', 'n_rng')} as double) as avg_temp_range
  from g
)
select *, cast(row_number() over (order by avg_max_temp desc nulls last,
                                  location_id asc nulls first, location_name asc nulls first) as int) as hotness_rank
from r
"""

MEAN_MAX_TEMP_SQL = f"""
with l as ({LATEST_FORECAST_SQL})
select 'by_location' as series, location_name, cast(null as date) as forecast_date,
       cast(count(*) as bigint) as rows, avg(max_temp) as mean_max_temp
from l group by location_name
union all
select 'by_date', cast(null as varchar), forecast_date, cast(count(*) as bigint), avg(max_temp)
from l group by forecast_date
"""

TEMPERATURE_OUTLIERS_SQL = f"""
with l as (select * from ({LATEST_FORECAST_SQL}) where location_id is not null and max_temp is not null),
s as (select *, avg(max_temp) over (partition by location_id) as location_mean,
             stddev_samp(max_temp) over (partition by location_id) as location_sd,
             count(*) over (partition by location_id) as n from l)
select location_id, forecast_date, max_temp, location_mean, location_sd,
       (max_temp - location_mean) / location_sd as z
from s where n >= 10 and location_sd <> 0 and abs(max_temp - location_mean) > 3 * location_sd
"""

HOTTEST_PER_DAY_SQL = f"""
select forecast_date, cast(rn as int) as rank, location_id, location_name, max_temp from (
  select *, row_number() over (partition by forecast_date order by max_temp desc, location_id asc) rn
  from ({LATEST_FORECAST_SQL})
  where location_id is not null and forecast_date is not null and max_temp is not null
) where rn <= 3
"""

STATE_DAILY_SUMMARY_SQL = f"""
select l.state_code, d.forecast_date, cast(count(*) as bigint) as locations,
       avg(d.max_temp) as mean_max_temp, avg(d.min_temp) as mean_min_temp,
       cast(count_if(d.summary_condition = 'Thunderstorms') as double) / count(*) as storm_share
from ({DAILY_CONDITIONS_SQL}) d join locations l on d.location_id = l.location_id
where l.state_code is not null
group by 1, 2
"""

REGIONAL_CLIMATOLOGY_SQL = f"""
select m.region, cast(date_trunc('month', d.forecast_date) as date) as month,
       cast(count(*) as bigint) as days, avg(d.max_temp) as mean_max_temp,
       avg(d.min_temp) as mean_min_temp, max(d.max_temp) as highest_max_temp,
       cast(count_if(d.summary_condition in ('Rain', 'Thunderstorms')) as double) / count(*) as wet_share
from ({DAILY_CONDITIONS_SQL}) d join ({REGION_MAP_SQL}) m using (location_id)
where d.forecast_date is not null
group by 1, 2
"""


def _runs_sql(source: str, flag: str, extra: str) -> str:
    return f"""
select location_id, min(forecast_date) as start_date, max(forecast_date) as end_date,
       cast(count(*) as bigint) as days, {extra}
from (
  select *, forecast_date - cast(row_number() over (partition by location_id order by forecast_date) as integer) as island
  from ({source}) where location_id is not null and forecast_date is not null and {flag}
) group by location_id, island having count(*) >= 3
"""


HEAT_STREAKS_SQL = _runs_sql(LATEST_FORECAST_SQL, "max_temp >= 35", "max(max_temp) as peak_max_temp")

WET_SPELLS_SQL = _runs_sql(
    DAILY_CONDITIONS_SQL,
    "summary_condition in ('Rain', 'Thunderstorms')",
    "cast(count_if(summary_condition = 'Thunderstorms') as bigint) as storm_days",
)

TEMP_RANGE_DISTRIBUTION_SQL = f"""
select temp_range, cast(count(*) as bigint) as rows, count(*) / sum(count(*)) over () as share,
       temp_range < 0 as negative
from ({DAILY_CONDITIONS_SQL}) group by temp_range
"""

APPROX_TOP_PHRASES_SQL = """
select summary_forecast, approx_rows, cast(row_number() over (order by approx_rows desc, summary_forecast asc) as int) as rank
from (
  select summary_forecast, cast(count(*) as bigint) as approx_rows from forecast_history
  where summary_forecast is not null group by 1
  order by approx_rows desc, summary_forecast asc limit 20
)
"""

CONDITION_BY_TIME_OF_DAY_SQL = f"""
with placed as (
  select region, morning_condition, afternoon_condition, night_condition
  from ({DAILY_CONDITIONS_SQL}) join locations using (location_id) join state_regions using (state_code)
), parts as (
  unpivot placed on morning_condition as morning, afternoon_condition as afternoon, night_condition as night
  into name part_of_day value condition
)
select region, part_of_day, condition, count(*) as forecasts,
       count(*) / sum(count(*)) over (partition by region, part_of_day) as share
from parts group by region, part_of_day, condition
"""
