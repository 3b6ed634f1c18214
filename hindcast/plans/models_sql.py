"""DuckDB statement of the bias-correction fit (see ``models.py``)."""

from hindcast.plans.accuracy_sql import FORECAST_ACCURACY_SQL

BIAS_CORRECTION_MODEL_SQL = f"""
with rows as (
  select lead_time_days, target_date, predicted_max_temp as x, actual_max_temp as y
  from ({FORECAST_ACCURACY_SQL}) where predicted_max_temp is not null and actual_max_temp is not null
), fit as (
  select lead_time_days, cast(count(*) as bigint) as n_train,
         regr_intercept(y, x) as intercept, regr_slope(y, x) as slope
  from rows where target_date < date '2025-10-01'
  group by 1 having count(distinct x) >= 2
), err as (
  select r.lead_time_days, cast(count(*) as bigint) as n_test, avg(abs(x - y)) as mae_raw,
         avg(abs(f.intercept + f.slope * x - y)) as mae_corrected
  from rows r join fit f using (lead_time_days) where r.target_date >= date '2025-10-01'
  group by 1
)
select f.lead_time_days, f.n_train, coalesce(e.n_test, 0) as n_test, f.intercept, f.slope,
       e.mae_raw, e.mae_corrected
from fit f left join err e using (lead_time_days)
"""
