"""Positions and running totals inside large groups, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 256


def running(rows: DataFrame, group: str, order: list[Column], amount: Column, name: str, slices: int = SLICES) -> DataFrame:
    """``rows`` with column ``name``: the total of ``amount`` over the rows before each one in its group.

    ``order`` starts with a column that spreads evenly (a hash).  Groups are
    cut into slices by it; slice totals are added up first, and then rows
    inside each slice, so a group with a third of all rows is spread over
    ``slices`` sorts.  With an amount of 1 this numbers rows from 0.
    """
    sliced = rows.withColumn("_slice", F.pmod(F.shiftright(order[0], 40), F.lit(slices))).withColumn("_amount", amount)
    totals = sliced.groupBy(group, "_slice").agg(F.sum("_amount").alias("_total"))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col(group).alias("_group"), F.col("_slice").alias("_at"), F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset")
    )
    inside = Window.partitionBy(group, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        sliced.withColumn("_inside", F.coalesce(F.sum("_amount").over(inside), F.lit(0)))
        .join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_slice") == F.col("_at")))
        .withColumn(name, F.col("_offset") + F.col("_inside"))
        .drop("_slice", "_amount", "_inside", "_group", "_at", "_offset")
    )
