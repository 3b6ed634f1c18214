"""DuckDB statement of the published views' sizes (see ``refresh.py``)."""

from hindcast.plans.accuracy_sql import FORECAST_ACCURACY_SQL
from hindcast.plans.snapshots_sql import DAILY_CONDITIONS_SQL, FORECAST_VINTAGES_SQL, LATEST_FORECAST_SQL


def _view_count(name: str, source: str, columns: int) -> str:
    return f"select '{name}' as view_name, count(*) as rows, {columns} as columns from ({source})"


PUBLISH_VIEWS_SQL = " union all ".join(
    [
        _view_count("forecast_history", "select * from forecast_history", 11),
        _view_count("latest_forecast", LATEST_FORECAST_SQL, 11),
        _view_count("forecast_vintages", FORECAST_VINTAGES_SQL, 8),
        _view_count("daily_conditions", DAILY_CONDITIONS_SQL, 15),
        _view_count("forecast_accuracy", FORECAST_ACCURACY_SQL, 15),
    ]
)
