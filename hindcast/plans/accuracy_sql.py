"""DuckDB statements of the accuracy relation and its summaries (see ``accuracy.py``)."""

from hindcast.plans.snapshots_sql import FORECAST_VINTAGES_SQL

# All forecasts of a location and day are gathered in one group, which holds its same-day forecast too.
FORECAST_ACCURACY_SQL = f"""
select location_id, f.location_name, target_date, f.issue_date, f.lead_time_days,
       f.max_temp as predicted_max_temp, actual.max_temp as actual_max_temp,
       f.max_temp - actual.max_temp as max_temp_error,
       abs(f.max_temp - actual.max_temp) as abs_max_temp_error,
       f.min_temp as predicted_min_temp, actual.min_temp as actual_min_temp,
       f.min_temp - actual.min_temp as min_temp_error,
       f.summary_condition as predicted_condition, actual.summary_condition as actual_condition,
       f.summary_condition = actual.summary_condition as condition_correct
from (
  select location_id, target_date, unnest(list(v) filter (where v.lead_time_days > 0)) as f,
         any_value(v) filter (where v.lead_time_days = 0) as actual
  from ({FORECAST_VINTAGES_SQL}) v
  where location_id is not null and target_date is not null
  group by location_id, target_date
)
where actual is not null
"""


def _measures(min_error: bool = True) -> str:
    cols = ["cast(count(*) as bigint) as pairs", "avg(max_temp_error) as mean_max_error"]
    if min_error:
        cols.append("avg(min_temp_error) as mean_min_error")
    cols += [
        "avg(abs_max_temp_error) as mae_max",
        "cast(count_if(condition_correct) as double) / count(*) as match_rate",
    ]
    return ", ".join(cols)


ACCURACY_BY_LEAD_SQL = f"""
select lead_time_days, {_measures()} from ({FORECAST_ACCURACY_SQL}) group by lead_time_days
"""

ACCURACY_TREND_SQL = f"""
select target_date, {_measures()} from ({FORECAST_ACCURACY_SQL}) group by target_date
"""

ACCURACY_BY_LOCATION_SQL = f"""
with acc as ({FORECAST_ACCURACY_SQL}),
per_lead as (
  select location_id, lead_time_days, avg(abs_max_temp_error) as m from acc group by 1, 2
),
worst as (
  select location_id, lead_time_days as worst_lead from (
    select *, row_number() over (partition by location_id order by m desc, lead_time_days asc) rn
    from per_lead where m is not null) where rn = 1
)
select t.*, w.worst_lead from (
  select location_id, {_measures()} from acc group by location_id
) t left join worst w using (location_id)
"""

REGION_MAP_SQL = """
select l.location_id, r.region from locations l join state_regions r on l.state_code = r.state_code
"""

ROLLING_ACCURACY_BY_REGION_SQL = f"""
with acc as (select a.*, m.region from ({FORECAST_ACCURACY_SQL}) a join ({REGION_MAP_SQL}) m using (location_id)),
days as (select distinct region, target_date from acc)
select d.region, d.target_date, cast(count(*) as bigint) as pairs,
       avg(a.max_temp_error) as mean_max_error, avg(a.abs_max_temp_error) as mae_max,
       cast(count_if(a.condition_correct) as double) / count(*) as match_rate
from days d join acc a on a.region = d.region
 and a.target_date between d.target_date - 6 and d.target_date
group by d.region, d.target_date
"""

ACCURACY_BY_REGION_LEAD_SQL = f"""
select m.region, a.lead_time_days, {_measures(min_error=False)}
from ({FORECAST_ACCURACY_SQL}) a join ({REGION_MAP_SQL}) m using (location_id)
group by 1, 2
"""

LEAD_SKILL_BY_CONDITION_SQL = f"""
select lead_time_days, actual_condition, {_measures()}
from ({FORECAST_ACCURACY_SQL}) group by lead_time_days, actual_condition
"""

CONDITION_CONFUSION_SQL = f"""
select lead_time_days, predicted_condition, actual_condition, cast(count(*) as bigint) as pairs,
       count(*) / sum(count(*)) over (partition by lead_time_days) as share_of_lead
from ({FORECAST_ACCURACY_SQL}) group by 1, 2, 3
"""

BIAS_BY_MONTH_SQL = f"""
select cast(date_trunc('month', target_date) as date) as month, lead_time_days,
       cast(count(*) as bigint) as pairs, avg(max_temp_error) as mean_max_error,
       avg(min_temp_error) as mean_min_error,
       case when count(max_temp_error) = 0 then null
            else cast(count_if(max_temp_error > 0) as double) / count(max_temp_error) end as warm_share
from ({FORECAST_ACCURACY_SQL}) group by 1, 2
"""

RAIN_RELIABILITY_SQL = f"""
select lead_time_days, predicted_condition, cast(count(*) as bigint) as pairs,
       cast(count_if(actual_condition in ('Rain', 'Thunderstorms')) as double) / count(*) as wet_share,
       cast(count_if(condition_correct) as double) / count(*) as hit_rate
from ({FORECAST_ACCURACY_SQL}) group by 1, 2
"""

FORECAST_CONSENSUS_SQL = f"""
select location_id, target_date, cast(count(*) as bigint) as vintages,
       avg(predicted_max_temp) as consensus_max, max(actual_max_temp) as actual_max_temp,
       avg(predicted_max_temp) - max(actual_max_temp) as consensus_error
from ({FORECAST_ACCURACY_SQL}) where lead_time_days between 1 and 6 group by 1, 2
"""

MISSING_ACTUALS_SQL = f"""
select location_id, target_date, cast(count_if(lead_time_days >= 1) as bigint) as predictions,
       min(issue_date) filter (where lead_time_days >= 1) as first_issue_date,
       max(issue_date) filter (where lead_time_days >= 1) as last_issue_date
from ({FORECAST_VINTAGES_SQL}) where location_id is not null
group by 1, 2
having count_if(lead_time_days >= 1) > 0 and count_if(lead_time_days = 0) = 0
"""

VINTAGE_MATRIX_SQL = f"""
select location_id, target_date, cast(count(*) as bigint) as vintages,
       {", ".join(f"max(max_temp) filter (where lead_time_days = {k}) as max_lead_{k}" for k in range(7))}
from ({FORECAST_VINTAGES_SQL})
where location_id is not null and lead_time_days between 0 and 6
group by 1, 2
"""

FORECAST_REVISIONS_SQL = f"""
select * from (
  select location_id, target_date, issue_date,
         lag(issue_date) over w as previous_issue_date, lead_time_days,
         max_temp - lag(max_temp) over w as max_revision,
         min_temp - lag(min_temp) over w as min_revision,
         summary_condition <> lag(summary_condition) over w as condition_changed
  from ({FORECAST_VINTAGES_SQL}) where location_id is not null
  window w as (partition by location_id, target_date order by issue_date)
) where previous_issue_date is not null
"""

SKILL_VS_PERSISTENCE_SQL = f"""
with acc as ({FORECAST_ACCURACY_SQL}),
pers as (select location_id, target_date as issue_date, max_temp as persist
         from ({FORECAST_VINTAGES_SQL}) where lead_time_days = 0),
j as (select a.*, p.persist from acc a join pers p using (location_id, issue_date)
      where p.persist is not null and a.predicted_max_temp is not null and a.actual_max_temp is not null)
select lead_time_days, cast(count(*) as bigint) as pairs,
       avg(abs(predicted_max_temp - actual_max_temp)) as mae_forecast,
       avg(abs(persist - actual_max_temp)) as mae_persistence,
       case when avg(abs(persist - actual_max_temp)) = 0 then null
            else 1 - avg(abs(predicted_max_temp - actual_max_temp)) / avg(abs(persist - actual_max_temp)) end as skill
from j group by 1
"""

ACCURACY_BY_LOCATION_TYPE_SQL = f"""
select l.location_type, a.lead_time_days, {_measures(min_error=False)}
from ({FORECAST_ACCURACY_SQL}) a join locations l on a.location_id = l.location_id
where l.location_type is not null
group by 1, 2
"""
