"""Maximal runs of consecutive calendar days that satisfy a condition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consecutive_day_runs(
    df: DataFrame,
    keys: Sequence[str],
    day: str,
    flag: Column,
    min_days: int,
    measures: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per maximal run of consecutive days of a key on which ``flag`` holds.

    A missing date ends a run.  Uses the gaps-and-islands identity: for the
    flagged days of one key, ``day - row_number`` is constant within a run, so
    runs are found with one window and one aggregation -- no self-join and no
    per-key Python.  Output: keys, start_date, end_date, days, plus ``measures``
    (aggregate expressions over the run's rows).
    """
    flagged = df.where(flag)
    w = Window.partitionBy(*keys).orderBy(F.col(day))
    islands = flagged.withColumn(
        "_island", F.date_sub(F.col(day), F.row_number().over(w).cast("int"))
    )
    aggs = [
        F.min(day).alias("start_date"),
        F.max(day).alias("end_date"),
        F.count(F.lit(1)).alias("days"),
    ]
    aggs += [expr.alias(name) for name, expr in (measures or {}).items()]
    runs = islands.groupBy(*keys, "_island").agg(*aggs).drop("_island")
    return runs.where(F.col("days") >= min_days)
