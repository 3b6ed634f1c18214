"""The history's two deduplicated views: newest forecast, and one forecast per issue day.

``latest_forecast`` keeps, for every (location, target date), the row of the
newest pull -- stale rows (target before the pull's local day) included.
``forecast_vintages`` keeps the newest row of every local issue day instead,
drops stale rows and adds the lead time, so accuracy can be measured by lead.
Both start from the raw history; vintages must not be derived from the
latest forecast, which has already collapsed the issue days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hindcast.functions import classify_condition, lead_time_days, local_date, temp_range
from hindcast.operators.topn import latest_per_key
from hindcast.schemas import HISTORY_COLUMNS

LATEST_KEYS = ("location_id", "forecast_date")
VINTAGE_KEYS = ("location_id", "forecast_date", "issue_date")
# More groups tell replaced rows apart more sharply and make the broadcast table longer.
PLACE_GROUPS = 32

# Columns that decide between rows pulled at the same instant, so that the
# choice among exact ties is the same on every run and partitioning.
TIEBREAK_COLUMNS = tuple(c for c in HISTORY_COLUMNS if c not in ("location_id", "forecast_date", "ingested_at"))


# The columns a vintage keeps besides its keys break its ties the same way.
VINTAGE_TIEBREAK = ("location_name", "summary_forecast", "min_temp", "max_temp")


def latest_forecast(history: DataFrame) -> DataFrame:
    """Newest forecast for each (location_id, forecast_date), whole row, values unchanged."""
    return latest_per_key(history.select(*HISTORY_COLUMNS), LATEST_KEYS, "ingested_at", TIEBREAK_COLUMNS)


def without_replaced(history: DataFrame) -> DataFrame:
    """The history without most rows that ``latest_forecast`` would drop, found before they are shuffled.

    Places are put into a fixed number of groups.  For every forecast day,
    each place of a group has a row at least as new as the oldest of their
    newest rows, so whatever is older can't be the newest of its place.  These
    limits are a few rows per calendar day however long the history is, which
    is why they are broadcast.  Rows without a day or a pull instant stay.
    """
    place_group = F.pmod(F.hash("location_id"), F.lit(PLACE_GROUPS)).alias("_group")
    newest = history.groupBy(*LATEST_KEYS).agg(F.max("ingested_at").alias("_newest"))
    limits = newest.groupBy("forecast_date", place_group).agg(F.min("_newest").alias("_limit"))
    rows = history.select("*", place_group).join(F.broadcast(limits), ["forecast_date", "_group"], "left")
    return rows.where(F.coalesce(F.col("ingested_at") >= F.col("_limit"), F.lit(True))).select(*history.columns)


def forecast_as_of(history: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Time travel: ``latest_forecast`` as it was known at instant ``as_of`` (UTC).

    The filter sits below the window, so Parquet row groups pulled later are
    skipped by the scan's pushed predicate on ingested_at.
    """
    if isinstance(as_of, dt.datetime):
        if as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=dt.timezone.utc)
        bound = F.lit(as_of).cast("timestamp")
    else:
        bound = F.to_timestamp(F.lit(as_of))
    return latest_forecast(history.where(F.col("ingested_at") <= bound))


def with_issue_date(history: DataFrame) -> DataFrame:
    """Add the local (UTC+8) calendar day of each pull as ``issue_date``."""
    return history.withColumn("issue_date", local_date("ingested_at"))


def vintage_rows(history: DataFrame, clustered: bool = False) -> DataFrame:
    """Newest row per (location, target date, issue day), stale rows removed.

    Keeps forecast_date and ingested_at so later steps can reuse the
    partitioning.  The stale filter only reads key columns, so applying it
    before the top-1 gives the same rows and shrinks the shuffle.
    ``clustered`` is that of ``latest_per_key``.
    """
    base = with_issue_date(
        history.select(
            "location_id",
            "location_name",
            "forecast_date",
            "summary_forecast",
            "min_temp",
            "max_temp",
            "ingested_at",
        )
    ).where(F.col("forecast_date") >= F.col("issue_date"))
    return latest_per_key(base, VINTAGE_KEYS, "ingested_at", VINTAGE_TIEBREAK, clustered)


def forecast_vintages(history: DataFrame) -> DataFrame:
    """One forecast per (location_id, target_date, issue_date) with lead and summary category."""
    v = vintage_rows(history)
    return v.select(
        "location_id",
        "location_name",
        F.col("forecast_date").alias("target_date"),
        "issue_date",
        lead_time_days("forecast_date", "issue_date").alias("lead_time_days"),
        "min_temp",
        "max_temp",
        classify_condition("summary_forecast").alias("summary_condition"),
    )


def daily_conditions(history: DataFrame) -> DataFrame:
    """Latest forecast per location and date, with temperature range and four categories."""
    return with_conditions(latest_forecast(history))


def with_conditions(latest: DataFrame) -> DataFrame:
    """``daily_conditions`` from a latest forecast that is already at hand."""
    return latest.select(
        "location_id",
        "location_name",
        "forecast_date",
        "min_temp",
        "max_temp",
        temp_range("max_temp", "min_temp").alias("temp_range"),
        "morning_forecast",
        "afternoon_forecast",
        "night_forecast",
        "summary_forecast",
        classify_condition("morning_forecast").alias("morning_condition"),
        classify_condition("afternoon_forecast").alias("afternoon_condition"),
        classify_condition("night_forecast").alias("night_condition"),
        classify_condition("summary_forecast").alias("summary_condition"),
        "ingested_at",
    )
