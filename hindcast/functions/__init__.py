"""Column expressions.  All are native Spark expressions (no Python UDFs)."""

from hindcast.functions.conditions import classify_columns, classify_condition
from hindcast.functions.measures import (
    absolute_error,
    condition_match,
    exact_mean_rounded,
    round_half_away,
    signed_error,
    temp_range,
)
from hindcast.functions.timefn import clock_seconds, lead_time_days, local_date, local_hour, month_start, service_instant

__all__ = [
    "absolute_error",
    "classify_columns",
    "classify_condition",
    "clock_seconds",
    "condition_match",
    "exact_mean_rounded",
    "lead_time_days",
    "local_date",
    "local_hour",
    "month_start",
    "round_half_away",
    "service_instant",
    "signed_error",
    "temp_range",
]
