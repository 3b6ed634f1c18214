"""Accuracy figures that are kept current by what changed, not computed anew.

Three things are stored: the forecast vintages behind the figures, and for
every batch of history rows how much it moved the figures of each lead.  A
batch only reads the target months it touches and scores the target days that
changed; their old share is taken off and their new one added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hindcast.functions import month_start
from hindcast.plans.accuracy import forecast_accuracy
from hindcast.plans.snapshots import LATEST_KEYS, vintage_rows
from hindcast.session import ensure_checkpoint_dir
from hindcast.sources.payloads import ingest_rows
from hindcast.sources.tables import relation_exists
from hindcast.streaming.sinks import BATCH_COLUMN, read_versions, write_batch

VINTAGES = T.StructType(
    [
        T.StructField("location_id", T.StringType()),
        T.StructField("location_name", T.StringType()),
        T.StructField("forecast_date", T.DateType()),
        T.StructField("summary_forecast", T.StringType()),
        T.StructField("min_temp", T.LongType()),
        T.StructField("max_temp", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("target_month", T.DateType()),
    ]
)
#: Sums from which all figures of a lead follow; those of several batches add up.
SHARES = ("pairs", "errors", "absolute_error", "hits", "restated")
FIGURES = T.StructType([T.StructField(c, T.LongType()) for c in ("lead_time_days", *SHARES)])
#: The batch that published the first figures.
FIRST = 0


def saved_late(hours: int = 24) -> Column:
    """Responses that reached storage more than ``hours`` after their pull."""
    return F.unix_micros("saved_at") - F.unix_micros("pulled_at") > hours * 3_600_000_000


def _shares(first: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """How the sums of each lead move when the scored rows ``before`` become ``after``."""
    keys = ["location_id", "target_date", "issue_date", "lead_time_days"]
    score = F.struct("max_temp_error", F.abs("max_temp_error").alias("size"), "condition_correct")
    sides = {"first": first, "before": before, "after": after}
    rows = None
    for name, side in sides.items():
        part = side.select(*keys, *[(score if name == n else F.lit(None)).alias(n) for n in sides])
        rows = part if rows is None else rows.unionByName(part)
    met = rows.groupBy(*keys).agg(*[F.first(n, ignorenulls=True).alias(n) for n in sides])

    def moved(measure) -> Column:
        return F.sum(F.coalesce(measure("after"), F.lit(0)) - F.coalesce(measure("before"), F.lit(0)))

    measures = {
        "pairs": lambda side: F.col(side).isNotNull().cast("long"),
        "errors": lambda side: F.col(f"{side}.size").isNotNull().cast("long"),
        "absolute_error": lambda side: F.col(f"{side}.size"),
        "hits": lambda side: F.col(f"{side}.condition_correct").cast("long"),
        "restated": lambda side: (F.col("first").isNotNull() & F.col(side).isNotNull() & ~F.col("first").eqNullSafe(F.col(side))).cast("long"),
    }
    return met.groupBy("lead_time_days").agg(*[moved(measures[name]).alias(name) for name in SHARES])


def restate(rows: DataFrame, batch_id: int, target: str) -> None:
    """Add history rows to the figures stored under ``target``; batch 0 publishes the first figures.

    A batch that stopped half-way is run again under its number and replaces
    what it had written.  Rows that are known already change nothing.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    vintages = f"{target}/vintages"
    incoming = vintage_rows(rows).where("location_id is not null").withColumn("target_month", month_start("forecast_date"))
    incoming = incoming.select(VINTAGES.names).checkpoint()
    if relation_exists(spark, vintages):
        # The list of months is as short as the calendar.
        months = [r["target_month"] for r in incoming.select("target_month").distinct().collect()]
        known = read_versions(spark, vintages, VINTAGES).where((F.col(BATCH_COLUMN) < batch_id) & F.col("target_month").isin(months))
        new = incoming.subtract(known.select(VINTAGES.names)).checkpoint()
    else:
        # All rows are new, and the plan ends up without the steps on known ones.
        new = incoming
        known = incoming.where(F.lit(False)).withColumn(BATCH_COLUMN, F.lit(FIRST).cast("long"))
    known = known.join(new.select(*LATEST_KEYS).distinct(), list(LATEST_KEYS), "left_semi")
    scored = [forecast_accuracy(v) for v in (known.where(F.col(BATCH_COLUMN) == FIRST), known, known.unionByName(new, allowMissingColumns=True))]
    write_batch(_shares(*scored), batch_id, f"{target}/figures")
    write_batch(new, batch_id, vintages, ["target_month"])


def restate_payloads(payloads: DataFrame, batch_id: int, target: str) -> None:
    """``restate`` with the accepted rows of saved responses."""
    restate(ingest_rows(payloads), batch_id, target)


def accuracy_restatement(spark: SparkSession, target: str) -> DataFrame:
    """Per lead, the first and the current figures, and how many scored forecasts have another result since."""
    shares = read_versions(spark, f"{target}/figures", FIGURES)
    first = F.col(BATCH_COLUMN) == FIRST
    sums = shares.groupBy("lead_time_days").agg(
        *[F.sum(c).alias(f"{c}_final") for c in SHARES],
        *[F.coalesce(F.sum(F.when(first, F.col(c))), F.lit(0)).alias(f"{c}_first") for c in SHARES],
    )
    ratio = lambda total, count: F.try_divide(F.col(total).cast("double"), F.col(count))
    return sums.where("pairs_final > 0").select(
        "lead_time_days",
        "pairs_first",
        "pairs_final",
        F.col("restated_final").alias("restated"),
        *[ratio(f"absolute_error_{when}", f"errors_{when}").alias(f"mae_max_{when}") for when in ("first", "final")],
        *[ratio(f"hits_{when}", f"pairs_{when}").alias(f"match_rate_{when}") for when in ("first", "final")],
    )
