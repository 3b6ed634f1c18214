"""Newest row per key, and top-k rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str = "ingested_at",
    tiebreak: Sequence[str] = (),
    clustered: bool = False,
) -> DataFrame:
    """Keep the whole row with the greatest ``order_by`` for every key.

    Null key values form their own group and nulls inside the winning row are
    kept as they are.  ``tiebreak`` columns (ascending) make the choice among
    rows tied on ``order_by`` deterministic.

    Rows are brought together by key before they are sorted.  A task then
    sorts one shuffle partition, whose size doesn't depend on how large the
    files are; sorting where they are read would hold a whole split of
    tightly compressed rows in memory.  ``clustered`` says that rows of equal
    keys already share a partition.
    """
    rows = df if clustered else df.repartition(*keys)
    order: list[Column] = [F.col(order_by).desc_nulls_last()]
    order += [F.col(c).asc_nulls_first() for c in tiebreak]
    w = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of every group by ``order``, numbered 1..k in ``rank_col``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
