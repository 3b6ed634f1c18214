"""Global row numbers without funnelling every row through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hindcast.session import ensure_checkpoint_dir


def number_by_value(
    df: DataFrame,
    value: str,
    tiebreak: Sequence[str],
    out: str = "rank",
    descending: bool = True,
) -> DataFrame:
    """Number all rows 1..n by ``value`` (nulls last), ties broken by ``tiebreak``.

    A plain ``row_number()`` over an unpartitioned window sorts every row in a
    single task.  Here only the histogram of distinct values (for rounded
    temperatures: a few thousand rows at most) is ordered in one place; each
    row then gets ``offset of its value + position among equal values``, and
    the positions are numbered in parallel, one window partition per value.

    The input is read twice (histogram and rows), so it is first written to
    the shared checkpoint folder: the aggregation that produced it runs once,
    and a lost executor re-reads the checkpoint instead of re-running it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    v = F.col(value)
    order = v.desc_nulls_last() if descending else v.asc_nulls_last()
    running = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = hist.select(
        F.col(value).alias("_v"), (F.sum("_n").over(running) - F.col("_n")).alias("_offset")
    )
    joined = df.join(offsets, df[value].eqNullSafe(offsets["_v"]), "inner").drop("_v")
    within = Window.partitionBy(value).orderBy(*[F.col(c).asc_nulls_first() for c in tiebreak])
    return joined.withColumn(
        out, (F.col("_offset") + F.row_number().over(within)).cast("int")
    ).drop("_offset")
