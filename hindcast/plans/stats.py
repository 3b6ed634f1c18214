"""Temperature statistics, rankings and climate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hindcast.config import HOT_DAY_MAX_TEMP, WET_CATEGORIES
from hindcast.functions import exact_mean_rounded, month_start, round_half_away, temp_range
from hindcast.operators.ranking import number_by_value
from hindcast.operators.runs import consecutive_day_runs
from hindcast.operators.topn import top_k_per_group


def location_stats(history: DataFrame) -> DataFrame:
    """Temperature statistics per (location_id, location_name) over the raw history, ranked.

    Every repeat and stale row counts and a renamed id forms two groups: the
    statistics describe what was pulled, not a cleaned view.  Means are
    rounded exactly from integer sums (see ``exact_mean_rounded``); the
    standard deviation is the sample one, null below two values.  Locations
    are numbered hottest first by the rounded mean maximum, nulls last, ties
    by id and name.
    """
    pruned = history.select("location_id", "location_name", "min_temp", "max_temp")
    rng = temp_range("max_temp", "min_temp")
    stats = pruned.groupBy("location_id", "location_name").agg(
        F.count(F.lit(1)).alias("forecast_rows"),
        F.sum("max_temp").alias("_s_max"),
        F.count("max_temp").alias("_n_max"),
        F.stddev_samp("max_temp").alias("_sd_max"),
        F.sum("min_temp").alias("_s_min"),
        F.count("min_temp").alias("_n_min"),
        F.sum(rng).alias("_s_rng"),
        F.count(rng).alias("_n_rng"),
    )
    rounded = stats.select(
        "location_id",
        "location_name",
        "forecast_rows",
        exact_mean_rounded("_s_max", "_n_max").alias("avg_max_temp"),
        round_half_away("_sd_max").alias("stddev_max_temp"),
        exact_mean_rounded("_s_min", "_n_min").alias("avg_min_temp"),
        exact_mean_rounded("_s_rng", "_n_rng").alias("avg_temp_range"),
    )
    ranked = number_by_value(
        rounded, "avg_max_temp", ["location_id", "location_name"], out="hotness_rank"
    )
    return ranked.select(
        "location_id",
        "location_name",
        "forecast_rows",
        "avg_max_temp",
        "stddev_max_temp",
        "avg_min_temp",
        "avg_temp_range",
        "hotness_rank",
    )


def mean_max_temp(latest: DataFrame) -> DataFrame:
    """The two dashboard series over the latest forecasts: by location name and by date.

    One aggregation with two grouping sets; ids that share a name are merged.
    """
    grouped = latest.groupingSets(
        [["location_name"], ["forecast_date"]], "location_name", "forecast_date"
    ).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("rows"),
        F.avg("max_temp").alias("mean_max_temp"),
    )
    return grouped.select(
        F.when(F.col("_gid") == 1, "by_location").otherwise("by_date").alias("series"),
        "location_name",
        "forecast_date",
        "rows",
        "mean_max_temp",
    )


def temperature_outliers(latest: DataFrame, z_limit: float = 3.0, min_values: int = 10) -> DataFrame:
    """Latest forecasts whose maximum is more than ``z_limit`` sample deviations from the location mean."""
    scoped = latest.where(F.col("location_id").isNotNull() & F.col("max_temp").isNotNull())
    per_loc = Window.partitionBy("location_id")
    with_stats = scoped.select(
        "location_id",
        "forecast_date",
        "max_temp",
        F.avg("max_temp").over(per_loc).alias("location_mean"),
        F.stddev_samp("max_temp").over(per_loc).alias("location_sd"),
        F.count(F.lit(1)).over(per_loc).alias("_n"),
    )
    dev = F.col("max_temp") - F.col("location_mean")
    return with_stats.where(
        (F.col("_n") >= min_values)
        & (F.col("location_sd") != 0)
        & (F.abs(dev) > F.lit(z_limit) * F.col("location_sd"))
    ).select(
        "location_id",
        "forecast_date",
        "max_temp",
        "location_mean",
        "location_sd",
        (dev / F.col("location_sd")).alias("z"),
    )


def hottest_per_day(latest: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` hottest locations of every forecast date (max descending, id ascending)."""
    scoped = latest.where(
        F.col("location_id").isNotNull()
        & F.col("forecast_date").isNotNull()
        & F.col("max_temp").isNotNull()
    )
    top = top_k_per_group(
        scoped,
        ["forecast_date"],
        [F.col("max_temp").desc(), F.col("location_id").asc()],
        k,
    )
    return top.select(
        "forecast_date", F.col("rank").cast("int").alias("rank"), "location_id", "location_name", "max_temp"
    )


def state_daily_summary(conditions: DataFrame, locations: DataFrame) -> DataFrame:
    """Per state and date: mean temperatures and share of locations expecting thunderstorms."""
    states = locations.where(F.col("state_code").isNotNull()).select("location_id", "state_code")
    joined = conditions.join(states, "location_id", "inner")
    return joined.groupBy("state_code", "forecast_date").agg(
        F.count(F.lit(1)).alias("locations"),
        F.avg("max_temp").alias("mean_max_temp"),
        F.avg("min_temp").alias("mean_min_temp"),
        (F.count_if(F.col("summary_condition") == "Thunderstorms") / F.count(F.lit(1))).alias(
            "storm_share"
        ),
    )


def regional_climatology(conditions: DataFrame, regions: DataFrame) -> DataFrame:
    """Monthly forecast climate per region: temperatures and the share of wet days."""
    scoped = conditions.where(F.col("forecast_date").isNotNull()).join(regions, "location_id", "inner")
    return (
        scoped.withColumn("month", month_start("forecast_date"))
        .groupBy("region", "month")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.avg("max_temp").alias("mean_max_temp"),
            F.avg("min_temp").alias("mean_min_temp"),
            F.max("max_temp").alias("highest_max_temp"),
            (F.count_if(F.col("summary_condition").isin(*WET_CATEGORIES)) / F.count(F.lit(1))).alias(
                "wet_share"
            ),
        )
    )


def condition_by_time_of_day(conditions: DataFrame, regions: DataFrame) -> DataFrame:
    """How often each weather category is forecast per region and part of day, and its share there.

    Every latest forecast with a region counts once in the morning, afternoon
    and night.  Rows are counted per location before they meet the regions.
    """
    parts = F.array(
        *[F.struct(F.lit(p).alias("part_of_day"), F.col(f"{p}_condition").alias("condition")) for p in ("morning", "afternoon", "night")]
    )
    keys = ["part_of_day", "condition"]
    per_location = conditions.select("location_id", F.inline(parts)).groupBy("location_id", *keys).agg(F.count(F.lit(1)).alias("n"))
    counts = per_location.join(regions, "location_id").groupBy("region", *keys).agg(F.sum("n").alias("forecasts"))
    total = F.sum("forecasts").over(Window.partitionBy("region", "part_of_day"))
    return counts.withColumn("share", F.col("forecasts") / total)


def heat_streaks(latest: DataFrame, threshold: int = HOT_DAY_MAX_TEMP, min_days: int = 3) -> DataFrame:
    """Runs of ``min_days`` or more consecutive hot days per location in the latest forecasts."""
    scoped = latest.where(F.col("location_id").isNotNull() & F.col("forecast_date").isNotNull())
    return consecutive_day_runs(
        scoped,
        ["location_id"],
        "forecast_date",
        F.coalesce(F.col("max_temp") >= threshold, F.lit(False)),
        min_days,
        {"peak_max_temp": F.max("max_temp")},
    )


def wet_spells(conditions: DataFrame, min_days: int = 3) -> DataFrame:
    """Runs of ``min_days`` or more consecutive rainy or stormy days per location."""
    scoped = conditions.where(F.col("location_id").isNotNull() & F.col("forecast_date").isNotNull())
    return consecutive_day_runs(
        scoped,
        ["location_id"],
        "forecast_date",
        F.col("summary_condition").isin(*WET_CATEGORIES),
        min_days,
        {"storm_days": F.count_if(F.col("summary_condition") == "Thunderstorms")},
    )


def temp_range_distribution(conditions: DataFrame) -> DataFrame:
    """How many latest forecasts have each temperature range, negatives included."""
    counts = conditions.groupBy("temp_range").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(
        "temp_range",
        "rows",
        (F.col("rows") / total).alias("share"),
        (F.col("temp_range") < 0).alias("negative"),
    )


def write_location_stats(history: DataFrame, target: str) -> int:
    """Replace the statistics table at ``target`` with ``location_stats``; returns rows written."""
    from hindcast.sources.tables import sink_overwrite

    return sink_overwrite(location_stats(history), target)
