"""DuckDB statement of the summary of named tables (see ``warehouse.py``)."""

from hindcast.plans.accuracy_sql import FORECAST_ACCURACY_SQL
from hindcast.plans.snapshots_sql import DAILY_CONDITIONS_SQL, FORECAST_VINTAGES_SQL, LATEST_FORECAST_SQL
from hindcast.plans.stats_sql import LOCATION_STATS_SQL
from hindcast.sources.payloads_sql import INGEST_SNAPSHOT_SQL


def _line(name: str, sql: str, day: str) -> str:
    return f"select '{name}' as table_name, count(*) as rows, min({day}) as first_day, max({day}) as last_day from ({sql})"


_LINES = [
    _line("forecast_history", "from forecast_history", "forecast_date"),
    _line("latest_forecast", LATEST_FORECAST_SQL, "forecast_date"),
    _line("daily_conditions", DAILY_CONDITIONS_SQL, "forecast_date"),
    _line("forecast_vintages", FORECAST_VINTAGES_SQL, "target_date"),
    _line("forecast_accuracy", FORECAST_ACCURACY_SQL, "target_date"),
    _line("location_stats", LOCATION_STATS_SQL, "null::date"),
]

# Every relation reads the loaded rows too, through the name of the history.
WAREHOUSE_TABLES_SQL = f"""
with loaded as (from main.forecast_history union all by name from ({INGEST_SNAPSHOT_SQL})),
forecast_history as (from loaded)
{" union all ".join(_LINES)}
"""
