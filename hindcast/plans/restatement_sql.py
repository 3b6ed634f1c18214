"""DuckDB statement of the restated accuracy figures (see ``restatement.py``): both sets computed from all responses."""

from hindcast.plans.accuracy_sql import FORECAST_ACCURACY_SQL
from hindcast.sources.payloads_sql import INGEST_SNAPSHOT_SQL, ingest_rows_sql


def _scored(rows: str) -> str:
    return f"with forecast_history as ({rows}) select * from ({FORECAST_ACCURACY_SQL})"


_FIGURES = "count(*) as pairs, avg(abs(max_temp_error)) as mae_max, count(*) filter (condition_correct) / count(*) as match_rate"

ACCURACY_RESTATEMENT_SQL = f"""
with on_time as (select * from payloads where saved_at <= pulled_at + interval 24 hour),
first_rows as ({_scored(ingest_rows_sql("on_time"))}),
final_rows as ({_scored(INGEST_SNAPSHOT_SQL)}),
changed as (
  select b.lead_time_days, count(*) as restated
  from first_rows a join final_rows b using (location_id, target_date, issue_date)
  where a.max_temp_error is distinct from b.max_temp_error or a.condition_correct is distinct from b.condition_correct
  group by 1
),
a as (select lead_time_days, {_FIGURES} from first_rows group by 1),
b as (select lead_time_days, {_FIGURES} from final_rows group by 1)
select lead_time_days, coalesce(a.pairs, 0) as pairs_first, b.pairs as pairs_final, coalesce(restated, 0) as restated,
       a.mae_max as mae_max_first, b.mae_max as mae_max_final, a.match_rate as match_rate_first, b.match_rate as match_rate_final
from b left join a using (lead_time_days) left join changed using (lead_time_days)
"""
