"""Generic data checks: a check passes when it finds no violating rows.

Checks on one relation are evaluated together in a single aggregation (one
``count_if`` per check) and then unpivoted into one report row per check, so
any number of checks costs one pass over the relation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    """One declared check: ``failing`` is true on a violating row."""

    relation: str
    column_name: str
    check: str
    failing: Column


def not_null(relation: str, column: str) -> Check:
    return Check(relation, column, "not_null", F.col(column).isNull())


def accepted_values(relation: str, column: str, values: Iterable) -> Check:
    """Non-null values outside ``values`` fail; nulls pass."""
    values = list(values)
    c = F.col(column)
    return Check(relation, column, "accepted_values", c.isNotNull() & ~c.isin(*values))


def in_range(relation: str, column: str, low: int | None, high: int | None) -> Check:
    """Non-null values below ``low`` or above ``high`` fail; bounds are inclusive."""
    c = F.col(column)
    bad = F.lit(False)
    if low is not None:
        bad = bad | (c < F.lit(low))
    if high is not None:
        bad = bad | (c > F.lit(high))
    return Check(relation, column, "range", c.isNotNull() & bad)


def check_relation(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Evaluate ``checks`` on ``df`` in one pass: (relation, column_name, check, failing_rows, passed)."""
    if not checks:
        raise ValueError("no checks given")
    counts = df.agg(*[F.count_if(c.failing).alias(f"_c{i}") for i, c in enumerate(checks)])
    entries = F.array(
        *[
            F.struct(
                F.lit(c.relation).alias("relation"),
                F.lit(c.column_name).alias("column_name"),
                F.lit(c.check).alias("check"),
                F.col(f"_c{i}").cast("long").alias("failing_rows"),
            )
            for i, c in enumerate(checks)
        ]
    )
    return counts.select(F.inline(entries)).withColumn("passed", F.col("failing_rows") == 0)


def violations_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows with a null in ``column``."""
    return df.where(F.col(column).isNull())


def violations_accepted_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Each non-null value outside ``values`` with its number of rows."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(*list(values)))
        .groupBy(c.alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def violations_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with their row counts (nulls are values)."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def violations_range(df: DataFrame, column: str, low: int | None, high: int | None) -> DataFrame:
    """Rows whose non-null ``column`` lies outside [low, high]."""
    return df.where(in_range("", column, low, high).failing)
