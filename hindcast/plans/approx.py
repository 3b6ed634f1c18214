"""Approximate summaries for very large histories: sketches instead of exact sorts or sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hindcast.functions import local_date

# percentile_approx accuracy: the rank error is at most n / ACCURACY.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# log2 of the buckets of stored sketches.
SKETCH_BITS = 12


def approx_lead_error_quantiles(accuracy: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of the absolute max-temperature error per lead.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so no
    lead's errors are ever sorted in one place; results are values taken
    from the data with a rank error of at most n / 10,000.
    """
    scoped = accuracy.where(F.col("abs_max_temp_error").isNotNull())
    q = F.percentile_approx("abs_max_temp_error", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    agg = scoped.groupBy("lead_time_days").agg(F.count(F.lit(1)).alias("pairs"), q.alias("_q"))
    return agg.select(
        "lead_time_days",
        "pairs",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def approx_locations_per_day(history: DataFrame) -> DataFrame:
    """Exact row count and HyperLogLog++ estimate of distinct locations per local issue day."""
    return (
        history.select("location_id", local_date("ingested_at").alias("issue_date"))
        .groupBy("issue_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("location_id", DISTINCT_RSD).alias("approx_locations"),
        )
    )


def approx_median_max_temp(history: DataFrame) -> DataFrame:
    """Approximate median of each location's raw max-temperature values, with the exact count."""
    scoped = history.where(F.col("location_id").isNotNull() & F.col("max_temp").isNotNull())
    return scoped.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("values"),
        F.percentile_approx("max_temp", 0.5, PERCENTILE_ACCURACY).cast("long").alias("median_max_temp"),
    )


def approx_top_phrases(history: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent summary phrases with their counts.

    Counting per phrase is a map-side-combined aggregation, so it is exact
    at any scale (an error of zero is within the allowed N/1000); the top-k
    is taken per task and merged, never by sorting all phrases in one place.
    """
    counts = (
        history.where(F.col("summary_forecast").isNotNull())
        .groupBy("summary_forecast")
        .agg(F.count(F.lit(1)).alias("approx_rows"))
    )
    top = counts.orderBy(F.col("approx_rows").desc(), F.col("summary_forecast").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("approx_rows").desc(), F.col("summary_forecast").asc()))
    return top.withColumn("rank", rank.cast("int"))


def sampled_accuracy_estimate(accuracy: DataFrame, fraction: float = 0.01, seed: int = 20250101) -> DataFrame:
    """Mean absolute max-temperature error per lead from a Bernoulli sample of the scored rows."""
    scoped = accuracy.where(F.col("abs_max_temp_error").isNotNull()).select(
        "lead_time_days", "abs_max_temp_error"
    )
    sampled = scoped.sample(withReplacement=False, fraction=fraction, seed=seed)
    return sampled.groupBy("lead_time_days").agg(
        F.count(F.lit(1)).alias("sampled"),
        F.avg("abs_max_temp_error").alias("est_mae_max"),
    )


def location_sketches(history: DataFrame) -> DataFrame:
    """(issue_date, locations): per local issue day, a HyperLogLog sketch of its locations, about 4 kB.

    Store it once a day; sketches of any days can be merged later without
    reading the history again.
    """
    return history.groupBy(local_date("ingested_at").alias("issue_date")).agg(
        F.hll_sketch_agg("location_id", SKETCH_BITS).alias("locations")
    )


def approx_locations_by_period(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Distinct locations pulled in the ``days`` days up to and including each issue day, from stored sketches.

    The estimates have a relative standard error of 1.3 %.
    """
    last_day = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    spread = sketches.select("issue_date", last_day.alias("_later"), "locations").withColumn(
        "last_day", F.date_add("issue_date", F.col("_later").cast("int"))
    )
    merged = spread.groupBy("last_day").agg(
        F.count(F.lit(1)).alias("days_pulled"),
        F.hll_sketch_estimate(F.hll_union_agg("locations")).alias("approx_locations"),
        F.max(F.col("_later") == 0).alias("_pulled"),
    )
    return merged.where("_pulled").drop("_pulled")
