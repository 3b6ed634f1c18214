"""The whole load with every table addressed by name, as SQL users see it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hindcast.plans.accuracy import score_vintages
from hindcast.plans.snapshots import forecast_vintages, latest_forecast, with_conditions, without_replaced
from hindcast.plans.stats import location_stats
from hindcast.sources.payloads import ingest_rows
from hindcast.sources.tables import sink_append, sink_overwrite

DAY_COLUMNS = ("forecast_date", "target_date")


def load_warehouse(history: DataFrame, payloads: DataFrame, raw: str, derived: str) -> list[str]:
    """Store the history and its five result tables by name; returns the names.

    ``raw.forecast_history`` becomes ``history`` with the accepted rows of
    ``payloads`` appended, repeats included.  The results are derived from that
    table and replace the tables of their names in ``derived``.  Missing
    namespaces and tables are created, and other tables stay as they are, so
    running it again on the same input gives the same tables.
    """
    spark = history.sparkSession
    stored = f"{raw}.forecast_history"
    sink_overwrite(history, stored)
    sink_append(ingest_rows(payloads).select(*history.columns), stored)
    names = [stored]

    def replace(name: str, rows: DataFrame) -> DataFrame:
        names.append(f"{derived}.{name}")
        sink_overwrite(rows, names[-1])
        return spark.table(names[-1])

    # Two results come from stored ones, the others from the history.
    latest = latest_forecast(without_replaced(spark.table(stored)))
    replace("daily_conditions", with_conditions(replace("latest_forecast", latest)))
    replace("forecast_accuracy", score_vintages(replace("forecast_vintages", forecast_vintages(spark.table(stored)))))
    replace("location_stats", location_stats(spark.table(stored)))
    return names


def table_summary(spark: SparkSession, names: list[str]) -> DataFrame:
    """(table_name, rows, first_day, last_day) of each named table, by the day its forecasts are for."""
    parts = []
    for name in names:
        table = spark.table(name)
        day = next((F.col(c) for c in DAY_COLUMNS if c in table.columns), F.lit(None).cast("date"))
        parts.append(
            table.agg(F.count(F.lit(1)).alias("rows"), F.min(day).alias("first_day"), F.max(day).alias("last_day")).select(
                F.lit(name.rsplit(".", 1)[-1]).alias("table_name"), "rows", "first_day", "last_day"
            )
        )
    summary = parts[0]
    for part in parts[1:]:
        summary = summary.unionAll(part)
    return summary
