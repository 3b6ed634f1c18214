"""Scoring advance forecasts against the same-day forecast, and summaries of the scores.

The "actual" of a (location, target date) is not an observation: it is the
last forecast pulled on the target day itself (lead 0).  Every advance
forecast (lead >= 1, no upper bound) of that key is scored against it;
targets whose day had no pull cannot be scored and drop out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hindcast.config import ACCEPTED_LEADS, WET_CATEGORIES
from hindcast.functions import (
    absolute_error,
    classify_condition,
    condition_match,
    lead_time_days,
    month_start,
    signed_error,
)
from hindcast.plans.snapshots import forecast_vintages, vintage_rows

ACCURACY_COLUMNS = (
    "location_id",
    "location_name",
    "target_date",
    "issue_date",
    "lead_time_days",
    "predicted_max_temp",
    "actual_max_temp",
    "max_temp_error",
    "abs_max_temp_error",
    "predicted_min_temp",
    "actual_min_temp",
    "min_temp_error",
    "predicted_condition",
    "actual_condition",
    "condition_correct",
)


def scored_vintages(history: DataFrame, drop_null_locations: bool = True) -> DataFrame:
    """Every vintage with the lead-0 vintage of its (location, target date) attached.

    Single-scan plan: the history is shuffled once on (location_id,
    forecast_date); the newest row per issue day and the lead-0 row of the
    target date are then both found inside that partitioning (a top-1 window
    and a whole-partition ``first`` window that reuses the same sort), so no
    self-join and no second scan or shuffle is needed.  A key holds at most
    one row per issue day, so no group grows with the data.

    ``_actual`` is a struct (max_temp, min_temp, condition) or null, and
    ``_scored`` marks the rows that belong to the accuracy relation.
    """
    base = history.where(F.col("location_id").isNotNull()) if drop_null_locations else history
    clustered = base.repartition("location_id", "forecast_date")
    v = vintage_rows(clustered, clustered=True)
    lead = lead_time_days("forecast_date", "issue_date")
    scored = v.select(
        "location_id",
        "location_name",
        F.col("forecast_date").alias("target_date"),
        "issue_date",
        lead.alias("lead_time_days"),
        "min_temp",
        "max_temp",
        classify_condition("summary_forecast").alias("summary_condition"),
        "summary_forecast",
    )
    same_target = Window.partitionBy("location_id", "target_date")
    actual = F.first(
        F.when(
            F.col("lead_time_days") == 0,
            F.struct(
                F.col("max_temp").alias("max_temp"),
                F.col("min_temp").alias("min_temp"),
                F.col("summary_condition").alias("condition"),
            ),
        ),
        ignorenulls=True,
    ).over(same_target)
    with_actual = scored.withColumn("_actual", actual)
    return with_actual.withColumn(
        "_scored",
        F.coalesce(
            (F.col("lead_time_days") >= 1)
            & F.col("_actual").isNotNull()
            & F.col("location_id").isNotNull(),
            F.lit(False),
        ),
    )


def forecast_accuracy(history: DataFrame, with_phrase: bool = False) -> DataFrame:
    """One row per advance forecast that has a same-day forecast for its location and date.

    ``with_phrase`` adds the advance forecast's raw ``summary_forecast`` text.
    """
    paired = scored_vintages(history).where(F.col("_scored"))
    extra = ["summary_forecast"] if with_phrase else []
    return paired.select(
        "location_id",
        "location_name",
        "target_date",
        "issue_date",
        "lead_time_days",
        F.col("max_temp").alias("predicted_max_temp"),
        F.col("_actual.max_temp").alias("actual_max_temp"),
        signed_error("max_temp", "_actual.max_temp").alias("max_temp_error"),
        absolute_error("max_temp", "_actual.max_temp").alias("abs_max_temp_error"),
        F.col("min_temp").alias("predicted_min_temp"),
        F.col("_actual.min_temp").alias("actual_min_temp"),
        signed_error("min_temp", "_actual.min_temp").alias("min_temp_error"),
        F.col("summary_condition").alias("predicted_condition"),
        F.col("_actual.condition").alias("actual_condition"),
        condition_match("summary_condition", "_actual.condition").alias("condition_correct"),
        *extra,
    )


def select_actuals(vintages: DataFrame) -> DataFrame:
    """Lead-0 vintages: the two keys and three measures renamed ``actual_*``."""
    return vintages.where(F.col("lead_time_days") == 0).select(
        "location_id",
        "target_date",
        F.col("min_temp").alias("actual_min_temp"),
        F.col("max_temp").alias("actual_max_temp"),
        F.col("summary_condition").alias("actual_condition"),
    )


def select_predictions(vintages: DataFrame) -> DataFrame:
    """Lead >= 1 vintages (no upper bound) with three measures renamed ``predicted_*``."""
    return vintages.where(F.col("lead_time_days") >= 1).select(
        "location_id",
        "location_name",
        "target_date",
        "issue_date",
        "lead_time_days",
        F.col("min_temp").alias("predicted_min_temp"),
        F.col("max_temp").alias("predicted_max_temp"),
        F.col("summary_condition").alias("predicted_condition"),
    )


def forecast_accuracy_by_join(history: DataFrame) -> DataFrame:
    """The same rows as ``forecast_accuracy``, planned as an inner self-join.

    Kept as the textbook form: predictions joined to actuals on
    (location_id, target_date).  It scans and shuffles the history twice.
    """
    return score_vintages(forecast_vintages(history))


def score_vintages(vintages: DataFrame) -> DataFrame:
    """The accuracy relation from vintages that are already at hand."""
    p = select_predictions(vintages)
    a = select_actuals(vintages)
    j = p.join(a, ["location_id", "target_date"], "inner")
    return j.select(
        "location_id",
        "location_name",
        "target_date",
        "issue_date",
        "lead_time_days",
        "predicted_max_temp",
        "actual_max_temp",
        signed_error("predicted_max_temp", "actual_max_temp").alias("max_temp_error"),
        absolute_error("predicted_max_temp", "actual_max_temp").alias("abs_max_temp_error"),
        "predicted_min_temp",
        "actual_min_temp",
        signed_error("predicted_min_temp", "actual_min_temp").alias("min_temp_error"),
        "predicted_condition",
        "actual_condition",
        condition_match("predicted_condition", "actual_condition").alias("condition_correct"),
    )


# ---------------------------------------------------------------------------
# Summaries.  Each is one aggregation; sums and counts are kept separately
# where a later step re-aggregates them (rolling windows, regions), so means
# are always taken over the non-null values of the whole group.

def _partial_sums(df: DataFrame, group: Sequence[str]) -> DataFrame:
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("_pairs"),
        F.sum("max_temp_error").alias("_sum_max"),
        F.count("max_temp_error").alias("_n_max"),
        F.sum("min_temp_error").alias("_sum_min"),
        F.count("min_temp_error").alias("_n_min"),
        F.sum("abs_max_temp_error").alias("_sum_abs"),
        F.count("abs_max_temp_error").alias("_n_abs"),
        F.count_if(F.col("condition_correct")).alias("_hits"),
    )


def _mean(total: str, count: str) -> Column:
    return F.try_divide(F.col(total).cast("double"), F.col(count))


def _measures_from_sums(min_error: bool = True) -> list[Column]:
    cols = [
        F.col("_pairs").alias("pairs"),
        _mean("_sum_max", "_n_max").alias("mean_max_error"),
    ]
    if min_error:
        cols.append(_mean("_sum_min", "_n_min").alias("mean_min_error"))
    cols += [
        _mean("_sum_abs", "_n_abs").alias("mae_max"),
        _mean("_hits", "_pairs").alias("match_rate"),
    ]
    return cols


def _resum(df: DataFrame, group: Sequence[str]) -> DataFrame:
    parts = ["_pairs", "_sum_max", "_n_max", "_sum_min", "_n_min", "_sum_abs", "_n_abs", "_hits"]
    return df.groupBy(*group).agg(*[F.sum(c).alias(c) for c in parts])


def accuracy_by_lead(accuracy: DataFrame) -> DataFrame:
    """Error and condition hit rate per lead time."""
    return _partial_sums(accuracy, ["lead_time_days"]).select("lead_time_days", *_measures_from_sums())


def accuracy_trend(accuracy: DataFrame) -> DataFrame:
    """Error and hit rate per target date, all leads together."""
    return _partial_sums(accuracy, ["target_date"]).select("target_date", *_measures_from_sums())


def accuracy_by_location(accuracy: DataFrame) -> DataFrame:
    """Error and hit rate per location, with the lead of its highest mean absolute error."""
    per_lead = _partial_sums(accuracy, ["location_id", "lead_time_days"])
    lead_mae = _mean("_sum_abs", "_n_abs")
    ranked = F.when(lead_mae.isNotNull(), F.struct(lead_mae, -F.col("lead_time_days")))
    totals = per_lead.groupBy("location_id").agg(
        *[F.sum(c).alias(c) for c in ["_pairs", "_sum_max", "_n_max", "_sum_min", "_n_min", "_sum_abs", "_n_abs", "_hits"]],
        F.max_by("lead_time_days", ranked).alias("worst_lead"),
    )
    return totals.select("location_id", *_measures_from_sums(), "worst_lead")


def region_map(locations: DataFrame, state_regions: DataFrame) -> DataFrame:
    """location_id -> region through the location's state code (exact codes).

    Locations with no code or an unknown code have no region.  No broadcast
    is forced: the planner broadcasts the state table only while its measured
    size is under the session's broadcast threshold, and joins by sort-merge
    beyond it.
    """
    return locations.select("location_id", "state_code").join(
        state_regions.select("state_code", "region"), "state_code", "inner"
    ).select("location_id", "region")


def rolling_accuracy_by_region(
    accuracy: DataFrame, regions: DataFrame, days: int = 7
) -> DataFrame:
    """Accuracy per region over the last ``days`` calendar days ending at each date.

    The scored rows are first summed per (location, target date) -- the
    accuracy relation is already clustered that way, so this costs no shuffle
    -- then joined to the region map and summed per (region, date).  The
    rolling window then runs over one row per region and day.
    """
    daily_loc = _partial_sums(accuracy, ["location_id", "target_date"])
    daily = _resum(daily_loc.join(regions, "location_id", "inner"), ["region", "target_date"])
    w = (
        Window.partitionBy("region")
        .orderBy(F.unix_date("target_date"))
        .rangeBetween(-(days - 1), 0)
    )
    rolled = daily.select(
        "region",
        "target_date",
        *[F.sum(c).over(w).alias(c) for c in ["_pairs", "_sum_max", "_n_max", "_sum_abs", "_n_abs", "_hits"]],
    )
    return rolled.select("region", "target_date", *_measures_from_sums(min_error=False))


def accuracy_by_region_lead(accuracy: DataFrame, regions: DataFrame) -> DataFrame:
    """Accuracy per region and lead time."""
    per_loc = _partial_sums(accuracy, ["location_id", "lead_time_days"])
    per_region = _resum(per_loc.join(regions, "location_id", "inner"), ["region", "lead_time_days"])
    return per_region.select("region", "lead_time_days", *_measures_from_sums(min_error=False))


def accuracy_by_location_type(accuracy: DataFrame, locations: DataFrame) -> DataFrame:
    """Accuracy per kind of place (district, town, recreation, ...) and lead time.

    Scores are summed per (location, lead) first, so the join to the location
    list carries one row per location and lead rather than every score.
    """
    per_loc = _partial_sums(accuracy, ["location_id", "lead_time_days"])
    kinds = locations.where(F.col("location_type").isNotNull()).select("location_id", "location_type")
    per_kind = _resum(per_loc.join(kinds, "location_id", "inner"), ["location_type", "lead_time_days"])
    return per_kind.select("location_type", "lead_time_days", *_measures_from_sums(min_error=False))


def lead_skill_by_condition(accuracy: DataFrame) -> DataFrame:
    """Error and hit rate per lead and actual weather category: which weather is forecast worst.

    The hit rate of a category is the share of its actual days that the
    advance forecast named correctly.  The handful of (lead, category) groups
    are summed map-side before the shuffle, so a category that covers most
    days still costs one partial row per task.
    """
    return _partial_sums(accuracy, ["lead_time_days", "actual_condition"]).select(
        "lead_time_days", "actual_condition", *_measures_from_sums()
    )


def condition_confusion(accuracy: DataFrame) -> DataFrame:
    """Counts of (predicted, actual) category pairs per lead, with their share of the lead."""
    counts = accuracy.groupBy("lead_time_days", "predicted_condition", "actual_condition").agg(
        F.count(F.lit(1)).alias("pairs")
    )
    lead_total = F.sum("pairs").over(Window.partitionBy("lead_time_days"))
    return counts.withColumn("share_of_lead", F.col("pairs") / lead_total)


def bias_by_month(accuracy: DataFrame) -> DataFrame:
    """Mean signed errors per target month and lead, and the share of too-warm forecasts."""
    return (
        accuracy.withColumn("month", month_start("target_date"))
        .groupBy("month", "lead_time_days")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.avg("max_temp_error").alias("mean_max_error"),
            F.avg("min_temp_error").alias("mean_min_error"),
            F.try_divide(
                F.count_if(F.col("max_temp_error") > 0).cast("double"), F.count("max_temp_error")
            ).alias("warm_share"),
        )
    )


def rain_reliability(accuracy: DataFrame) -> DataFrame:
    """Per lead and predicted category: how often rain or storm followed, and the hit rate."""
    return accuracy.groupBy("lead_time_days", "predicted_condition").agg(
        F.count(F.lit(1)).alias("pairs"),
        (F.count_if(F.col("actual_condition").isin(*WET_CATEGORIES)) / F.count(F.lit(1))).alias(
            "wet_share"
        ),
        (F.count_if(F.col("condition_correct")) / F.count(F.lit(1))).alias("hit_rate"),
    )


def forecast_consensus(accuracy: DataFrame, leads: Sequence[int] = ACCEPTED_LEADS) -> DataFrame:
    """Mean of all advance forecasts (leads 1-6) of a target day, scored against its actual."""
    scoped = accuracy.where(F.col("lead_time_days").isin(*leads))
    agg = scoped.groupBy("location_id", "target_date").agg(
        F.count(F.lit(1)).alias("vintages"),
        F.avg("predicted_max_temp").alias("consensus_max"),
        F.max("actual_max_temp").alias("actual_max_temp"),
    )
    return agg.withColumn("consensus_error", F.col("consensus_max") - F.col("actual_max_temp"))


def missing_actuals(vintages: DataFrame) -> DataFrame:
    """(location, target date) keys with advance forecasts but no same-day forecast."""
    advance = F.col("lead_time_days") >= 1
    agg = (
        vintages.where(F.col("location_id").isNotNull())
        .groupBy("location_id", "target_date")
        .agg(
            F.count_if(advance).alias("predictions"),
            F.max((F.col("lead_time_days") == 0).cast("int")).alias("_has_actual"),
            F.min(F.when(advance, F.col("issue_date"))).alias("first_issue_date"),
            F.max(F.when(advance, F.col("issue_date"))).alias("last_issue_date"),
        )
    )
    return agg.where((F.col("predictions") > 0) & (F.col("_has_actual") == 0)).drop("_has_actual")


def vintage_matrix(vintages: DataFrame, max_lead: int = 6) -> DataFrame:
    """One row per (location, target date) with the max-temperature forecast at each lead 0..6."""
    scoped = vintages.where(
        F.col("location_id").isNotNull() & F.col("lead_time_days").between(0, max_lead)
    )
    lead = F.col("lead_time_days")
    return scoped.groupBy("location_id", "target_date").agg(
        F.count(F.lit(1)).alias("vintages"),
        *[F.max(F.when(lead == k, F.col("max_temp"))).alias(f"max_lead_{k}") for k in range(max_lead + 1)],
    )


def forecast_revisions(vintages: DataFrame) -> DataFrame:
    """How each vintage changed from the previous issue day's forecast of the same target."""
    w = Window.partitionBy("location_id", "target_date").orderBy("issue_date")
    prev = vintages.where(F.col("location_id").isNotNull()).select(
        "location_id",
        "target_date",
        "issue_date",
        "lead_time_days",
        F.lag("issue_date").over(w).alias("previous_issue_date"),
        (F.col("max_temp") - F.lag("max_temp").over(w)).alias("max_revision"),
        (F.col("min_temp") - F.lag("min_temp").over(w)).alias("min_revision"),
        (F.col("summary_condition") != F.lag("summary_condition").over(w)).alias("condition_changed"),
    )
    return prev.where(F.col("previous_issue_date").isNotNull()).select(
        "location_id",
        "target_date",
        "issue_date",
        "previous_issue_date",
        "lead_time_days",
        "max_revision",
        "min_revision",
        "condition_changed",
    )


def skill_vs_persistence(accuracy: DataFrame, vintages: DataFrame) -> DataFrame:
    """Advance-forecast error against persistence (the issue day's own weather repeating)."""
    persistence = vintages.where(F.col("lead_time_days") == 0).select(
        "location_id",
        F.col("target_date").alias("issue_date"),
        F.col("max_temp").alias("_persist"),
    )
    joined = accuracy.join(persistence, ["location_id", "issue_date"], "inner").where(
        F.col("_persist").isNotNull()
        & F.col("predicted_max_temp").isNotNull()
        & F.col("actual_max_temp").isNotNull()
    )
    agg = joined.groupBy("lead_time_days").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.abs(F.col("predicted_max_temp") - F.col("actual_max_temp"))).alias("mae_forecast"),
        F.avg(F.abs(F.col("_persist") - F.col("actual_max_temp"))).alias("mae_persistence"),
    )
    return agg.withColumn(
        "skill",
        F.when(F.col("mae_persistence") != 0, 1 - F.col("mae_forecast") / F.col("mae_persistence")),
    )
