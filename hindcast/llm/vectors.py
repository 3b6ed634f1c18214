"""Shared steps on tables of embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_finite(vector: Column) -> Column:
    """True if the array is not null and holds neither nulls nor NaN nor infinities."""
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf"))), F.lit(False))


def fixed_point(vector: Column, steps: int) -> Column:
    """Components as whole numbers of ``1 / steps``, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a two-dimensional array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def one_row_per_id(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with one row of each ``key``, the smallest by all columns; rows without a key are left out.

    Only ids are counted across the table; whole rows move only if their id repeats.
    """
    repeated = rows.groupBy(key).count().where("count > 1").select(key)
    single = rows.where(F.col(key).isNotNull()).join(repeated, key, "left_anti").select(rows.columns)
    kept = rows.join(repeated, key, "left_semi").groupBy(key).agg(F.min(F.struct(*rows.columns)).alias("_row"))
    return single.unionByName(kept.select("_row.*"))
