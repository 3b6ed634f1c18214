"""Profiles of the pulls, issue days and phrases in the history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hindcast.functions import classify_condition, local_date, local_hour
from hindcast.schemas import HISTORY_COLUMNS, PHRASE_COLUMNS


def pull_profile(history: DataFrame) -> DataFrame:
    """One line per pull (distinct ingested_at): size, locations and span of target dates.

    The distinct-location count is planned by Spark as a two-step
    aggregation keyed first on (pull, location), so a large pull is spread
    over many tasks rather than counted in one.
    """
    agg = history.groupBy("ingested_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("location_id").alias("locations"),
        F.min("forecast_date").alias("first_target"),
        F.max("forecast_date").alias("last_target"),
    )
    return agg.select(
        "ingested_at",
        local_date("ingested_at").alias("issue_date"),
        "rows",
        "locations",
        "first_target",
        "last_target",
        (F.col("first_target") < F.col("issue_date")).alias("stale"),
    )


def issue_day_coverage(history: DataFrame) -> DataFrame:
    """Per location and local issue day: pulls, rows, and whether a same-day forecast exists."""
    base = history.where(F.col("location_id").isNotNull()).select(
        "location_id", "forecast_date", "ingested_at", local_date("ingested_at").alias("issue_date")
    )
    return base.groupBy("location_id", "issue_date").agg(
        F.count_distinct("ingested_at").alias("pulls"),
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.bool_or(F.col("forecast_date") == F.col("issue_date")), F.lit(False)).alias(
            "has_same_day"
        ),
    )


def phrase_first_seen(history: DataFrame) -> DataFrame:
    """When each summary phrase (exact text) first and last appeared, with its category."""
    return (
        history.where(F.col("summary_forecast").isNotNull())
        .groupBy("summary_forecast")
        .agg(
            F.min("ingested_at").alias("first_seen_at"),
            F.max("ingested_at").alias("last_seen_at"),
            F.count(F.lit(1)).alias("rows"),
        )
        .withColumn("category", classify_condition("summary_forecast"))
    )


def condition_phrase_categories(history: DataFrame) -> DataFrame:
    """Every distinct phrase of the four phrase columns, its category and how often it occurs."""
    cells = history.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.col(c).alias("phrase"),
                        F.lit(c == "summary_forecast").alias("is_summary"),
                    )
                    for c in PHRASE_COLUMNS
                ]
            )
        )
    )
    return (
        cells.groupBy("phrase")
        .agg(
            F.count(F.lit(1)).alias("cells"),
            F.count_if(F.col("is_summary")).alias("summary_cells"),
        )
        .select("phrase", classify_condition("phrase").alias("category"), "cells", "summary_cells")
    )


def dedupe_history(history: DataFrame) -> DataFrame:
    """The history without exact repeats: one row per distinct row of all eleven columns.

    Equal rows are brought together first, so that a task holds the distinct
    rows of one shuffle partition and not those of a whole split of the files.
    """
    return history.select(*HISTORY_COLUMNS).repartition(*HISTORY_COLUMNS).dropDuplicates()


def stale_pull_profile(history: DataFrame) -> DataFrame:
    """Per local hour of the pull: how many pulls still carried the previous local day.

    A pull is stale when its earliest target date is before its local issue
    day.  The profile tells at which local hours a pull schedule gets fresh
    forecasts.
    """
    pulls = pull_profile(history).withColumn("local_hour", local_hour("ingested_at"))
    return pulls.groupBy("local_hour").agg(
        F.count(F.lit(1)).alias("pulls"),
        F.count_if(F.col("stale")).alias("stale_pulls"),
        (F.count_if(F.col("stale")) / F.count(F.lit(1))).alias("stale_share"),
    )
