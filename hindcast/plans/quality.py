"""Data-quality reports over the history and the derived relations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hindcast.config import (
    ACCEPTED_LEADS,
    CATEGORIES,
    MAX_TEMP_BOUNDS,
    MIN_TEMP_BOUNDS,
    SUMMARY_WHEN_VALUES,
)
from hindcast.functions import local_date
from hindcast.operators.checks import Check, accepted_values, check_relation, not_null
from hindcast.plans.accuracy import score_vintages, scored_vintages
from hindcast.plans.snapshots import daily_conditions, forecast_vintages, latest_forecast, with_conditions
from hindcast.schemas import HISTORY_COLUMNS
from hindcast.session import new_work_dir

def declared_checks() -> dict[str, list[Check]]:
    """The sixteen declared checks, grouped by the relation they run on."""
    return {
        "latest_forecast": [
            not_null("latest_forecast", "location_id"),
            not_null("latest_forecast", "forecast_date"),
            not_null("latest_forecast", "max_temp"),
        ],
        "forecast_vintages": [
            not_null("forecast_vintages", "location_id"),
            not_null("forecast_vintages", "target_date"),
            not_null("forecast_vintages", "issue_date"),
            not_null("forecast_vintages", "lead_time_days"),
        ],
        "daily_conditions": [
            not_null("daily_conditions", "temp_range"),
            accepted_values("daily_conditions", "summary_condition", CATEGORIES),
            accepted_values("daily_conditions", "morning_condition", CATEGORIES),
            accepted_values("daily_conditions", "afternoon_condition", CATEGORIES),
            accepted_values("daily_conditions", "night_condition", CATEGORIES),
        ],
        "forecast_accuracy": [
            not_null("forecast_accuracy", "location_id"),
            not_null("forecast_accuracy", "target_date"),
            not_null("forecast_accuracy", "lead_time_days"),
            accepted_values("forecast_accuracy", "lead_time_days", ACCEPTED_LEADS),
        ],
    }


def _scoped(check: Check, condition: Column) -> Check:
    return Check(check.relation, check.column_name, check.check, condition & check.failing)


def quality_report(history: DataFrame) -> DataFrame:
    """The sixteen declared checks: (relation, column_name, check, failing_rows, passed).

    Two passes over the history instead of four: daily_conditions has one row
    per latest forecast and carries every column the latest-forecast checks
    read, and the accuracy rows are the flagged subset of the scored
    vintages, so each pair of relations is checked in one aggregation.
    """
    checks = declared_checks()
    daily = daily_conditions(history)
    daily_checks = checks["latest_forecast"] + checks["daily_conditions"]
    vintages = scored_vintages(history, drop_null_locations=False)
    vintage_checks = checks["forecast_vintages"] + [
        _scoped(c, F.col("_scored")) for c in checks["forecast_accuracy"]
    ]
    return check_relation(daily, daily_checks).unionByName(check_relation(vintages, vintage_checks))


def check_stored_relations(relations: dict[str, DataFrame]) -> DataFrame:
    """``quality_report`` over derived relations that are already stored, by name."""
    reports = [check_relation(relations[name], checks) for name, checks in declared_checks().items()]
    return reduce(DataFrame.unionByName, reports)


def null_counts(history: DataFrame) -> DataFrame:
    """Rows lacking each history column (empty text is not null), in one pass."""
    counts = history.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n_{c}") for c in HISTORY_COLUMNS],
    )
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n_{c}").cast("long").alias("null_rows"))
            for c in HISTORY_COLUMNS
        ]
    )
    return counts.select(F.inline(entries), F.col("_total").alias("total_rows")).select(
        "column_name",
        "null_rows",
        "total_rows",
        F.try_divide(F.col("null_rows").cast("double"), F.col("total_rows")).alias("null_share"),
    )


def unexpected_summary_when(history: DataFrame) -> DataFrame:
    """Each non-null summary_when value outside the allowed set, with its row count."""
    c = F.col("summary_when")
    return (
        history.where(c.isNotNull() & ~c.isin(*SUMMARY_WHEN_VALUES))
        .groupBy(c.alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def check_unique(history: DataFrame) -> DataFrame:
    """Natural keys (location_id, forecast_date, ingested_at) held by more than one row.

    A key repeats when a location's pull was recorded again.  Such pulls are
    found from the three key columns and stored; only their rows are then
    compared in full.  ``versions`` counts distinct rows, nulls equal.
    """
    spark, keys = history.sparkSession, ["location_id", "forecast_date", "ingested_at"]
    counted = history.select(*keys).repartition(*keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    # A stored table has a known size, by which the planner sees whether the scan can be filtered before the shuffle.
    stored = f"{new_work_dir(spark, 'repeated-pulls')}/pulls"
    pull = ["location_id", "ingested_at"]
    counted.where("_rows > 1").select(*[F.col(c).alias(f"_{c}") for c in pull]).distinct().write.parquet(stored)
    suspects = history.select(*HISTORY_COLUMNS).join(
        spark.read.parquet(stored), [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in pull], "left_semi"
    )
    per_version = suspects.repartition(*keys).groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_version.groupBy(*keys).agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_key.where("rows > 1").withColumn("conflicting", F.col("versions") > 1)


def check_range(latest: DataFrame) -> DataFrame:
    """Latest-forecast temperatures outside plausible bounds, one row per (row, column)."""
    cells = latest.select(
        "location_id",
        "forecast_date",
        F.inline(
            F.array(
                F.struct(F.lit("max_temp").alias("column_name"), F.col("max_temp").alias("value")),
                F.struct(F.lit("min_temp").alias("column_name"), F.col("min_temp").alias("value")),
            )
        ),
    )
    v = F.col("value")
    is_max = F.col("column_name") == "max_temp"
    low = F.when(is_max, MAX_TEMP_BOUNDS[0]).otherwise(MIN_TEMP_BOUNDS[0])
    high = F.when(is_max, MAX_TEMP_BOUNDS[1]).otherwise(MIN_TEMP_BOUNDS[1])
    return cells.where(v.isNotNull() & ((v < low) | (v > high)))


def swapped_temperatures(history: DataFrame) -> DataFrame:
    """History rows whose minimum exceeds the maximum; repeats stay repeated."""
    return history.where(F.col("min_temp") > F.col("max_temp")).select(
        "location_id",
        "forecast_date",
        "ingested_at",
        "min_temp",
        "max_temp",
        (F.col("min_temp") - F.col("max_temp")).alias("gap"),
    )


def stale_rows_report(history: DataFrame) -> DataFrame:
    """Per local issue day: rows forecasting a day already past when pulled."""
    issue = local_date("ingested_at")
    stale = F.col("forecast_date").isNotNull() & (F.col("forecast_date") < F.col("issue_date"))
    return (
        history.select("forecast_date", "ingested_at", issue.alias("issue_date"))
        .groupBy("issue_date")
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(stale).alias("stale_rows"),
            F.count_distinct(F.when(stale, F.col("ingested_at"))).alias("stale_pulls"),
        )
        .withColumn("stale_share", F.col("stale_rows") / F.col("total_rows"))
    )


def _spec_failing(spec, df: DataFrame) -> Column:
    cols = list(spec["columns"] or [])
    unknown = [c for c in cols if c not in df.columns]
    if not cols or unknown:
        raise ValueError(f"check {spec['check_id']}: unknown columns {unknown or cols}")
    kind = spec["check_type"]
    c = F.col(cols[0])
    if kind == "not_null":
        return c.isNull()
    if kind == "accepted_values":
        values = list(spec["accepted_values"] or [])
        return c.isNotNull() & ~c.cast("string").isin(*values)
    if kind == "range":
        bad = F.lit(False)
        if spec["min_value"] is not None:
            bad = bad | (c < F.lit(spec["min_value"]))
        if spec["max_value"] is not None:
            bad = bad | (c > F.lit(spec["max_value"]))
        return c.isNotNull() & bad
    raise ValueError(f"check {spec['check_id']}: unsupported type {kind!r}")


def _unique_failing_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    complete = df
    for c in cols:
        complete = complete.where(F.col(c).isNotNull())
    groups = complete.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("failing_rows"))


def declared_checks_report(history: DataFrame, check_specs: DataFrame) -> DataFrame:
    """Run every check of a check table against its relation; one report row per check.

    Column checks (not_null, accepted_values, range) on one relation share
    one aggregation; each uniqueness check is one grouped count.  The report
    columns are copied from the check table itself, which is configuration
    and read once to build the plan.  The history is deduplicated twice, and
    all relations are derived from these two stored results.
    """
    spark = check_specs.sparkSession
    folder = new_work_dir(spark, "checked-relations")
    latest_forecast(history).write.parquet(f"{folder}/latest_forecast")
    forecast_vintages(history).write.parquet(f"{folder}/forecast_vintages")
    latest, vintages = (spark.read.parquet(f"{folder}/{name}") for name in ("latest_forecast", "forecast_vintages"))
    specs = check_specs.select(
        "check_id", "relation", "columns", "check_type", "accepted_values", "min_value", "max_value"
    ).collect()
    relations = {
        "latest_forecast": latest,
        "forecast_vintages": vintages,
        "daily_conditions": with_conditions(latest),
        "forecast_accuracy": score_vintages(vintages),
    }
    results: list[DataFrame] = []
    by_relation: dict[str, list] = {}
    for spec in specs:
        if spec["relation"] not in relations:
            raise ValueError(f"check {spec['check_id']}: unknown relation {spec['relation']!r}")
        if spec["check_type"] == "unique":
            df = relations[spec["relation"]]
            cols = list(spec["columns"] or [])
            missing = [c for c in cols if c not in df.columns]
            if not cols or missing:
                raise ValueError(f"check {spec['check_id']}: unknown columns {missing or cols}")
            found = _unique_failing_rows(df, cols)
            results.append(
                found.select(
                    F.lit(spec["check_id"]).cast("long").alias("check_id"),
                    F.col("failing_rows").cast("long"),
                )
            )
        else:
            by_relation.setdefault(spec["relation"], []).append(spec)
    for name, group in by_relation.items():
        df = relations[name]
        counts = df.agg(*[F.count_if(_spec_failing(s, df)).alias(f"_c{i}") for i, s in enumerate(group)])
        entries = F.array(
            *[
                F.struct(
                    F.lit(s["check_id"]).cast("long").alias("check_id"),
                    F.col(f"_c{i}").cast("long").alias("failing_rows"),
                )
                for i, s in enumerate(group)
            ]
        )
        results.append(counts.select(F.inline(entries)))
    if results:
        found = results[0]
        for r in results[1:]:
            found = found.unionByName(r)
    else:
        found = spark.createDataFrame([], "check_id bigint, failing_rows bigint")
    return check_specs.select("check_id", "relation", "columns", "check_type").join(
        found, "check_id", "left"
    ).select(
        "check_id",
        "relation",
        "columns",
        "check_type",
        "failing_rows",
        (F.col("failing_rows") == 0).alias("passed"),
    )
