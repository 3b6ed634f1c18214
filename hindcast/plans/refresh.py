"""Publishing the derived relations as views, and the daily end-to-end run."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hindcast.plans.accuracy import forecast_accuracy, score_vintages
from hindcast.plans.ingest import resume_ingest
from hindcast.plans.quality import check_stored_relations
from hindcast.plans.snapshots import daily_conditions, forecast_vintages, latest_forecast, with_conditions
from hindcast.plans.stats import location_stats
from hindcast.schemas import HISTORY, HISTORY_COLUMNS, LOAD_RUNS
from hindcast.sources.tables import publish_views, read_relation, relation_exists, sink_overwrite

DERIVED_VIEWS = ("latest_forecast", "forecast_vintages", "daily_conditions", "forecast_accuracy")


def derived_relations(history: DataFrame) -> dict[str, DataFrame]:
    """The four derived relations of a history, by name."""
    return {
        "latest_forecast": latest_forecast(history),
        "forecast_vintages": forecast_vintages(history),
        "daily_conditions": daily_conditions(history),
        "forecast_accuracy": forecast_accuracy(history),
    }


def publish_derived_views(history: DataFrame, prefix: str = "") -> list[str]:
    """Register the history and its derived relations as temporary views for SQL."""
    relations = {"forecast_history": history, **derived_relations(history)}
    return publish_views({f"{prefix}{name}": df for name, df in relations.items()})


def view_summary(spark: SparkSession, names: list[str]) -> DataFrame:
    """Rows and columns of each published view, read back through SQL."""
    parts = [
        f"select '{name}' as view_name, count(*) as rows, "
        f"{len(spark.table(name).columns)} as columns from {name}"
        for name in names
    ]
    return spark.sql(" union all ".join(parts))


@dataclass(frozen=True)
class RefreshTables:
    """Where a daily run reads and writes.

    ``base_history`` is the history as of the previous runs (read only);
    new loads are appended to ``loaded_history`` and the history of record is
    the union of the two.  Derived relations, the check report and the
    statistics are written under ``output_dir``.
    """

    base_history: str
    payloads: DataFrame
    load_runs: DataFrame
    loaded_history: str
    new_runs: str
    quarantine: str
    output_dir: str


def daily_refresh(spark: SparkSession, t: RefreshTables) -> DataFrame:
    """Load new responses, rebuild the derived relations, run the checks, write location statistics.

    Only the latest forecast, the vintages and the statistics read the
    history; the other relations and the checks read what was just stored.
    Returns one row per step with the table it wrote and its row count.
    """
    loaded = resume_ingest(t.payloads, t.load_runs, t.loaded_history, t.new_runs, t.quarantine)
    history = read_relation(spark, t.base_history, HISTORY).select(*HISTORY_COLUMNS)
    if relation_exists(spark, t.loaded_history):
        history = history.unionByName(read_relation(spark, t.loaded_history, HISTORY).select(*HISTORY_COLUMNS))
    steps = [("load", t.loaded_history, loaded.rows_written), ("quarantine", t.quarantine, loaded.rejected)]
    stored: dict[str, DataFrame] = {}

    def rebuild(name: str, df: DataFrame) -> None:
        target = f"{t.output_dir}/{name}"
        steps.append(("rebuild", target, sink_overwrite(df, target)))
        stored[name] = read_relation(spark, target)

    rebuild("latest_forecast", latest_forecast(history))
    rebuild("forecast_vintages", forecast_vintages(history))
    rebuild("daily_conditions", with_conditions(stored["latest_forecast"]))
    rebuild("forecast_accuracy", score_vintages(stored["forecast_vintages"]))
    checks_target = f"{t.output_dir}/quality_report"
    steps.append(("check", checks_target, sink_overwrite(check_stored_relations(stored), checks_target)))
    stats_target = f"{t.output_dir}/location_stats"
    steps.append(("statistics", stats_target, sink_overwrite(location_stats(history), stats_target)))
    return spark.createDataFrame(steps, "step string, table string, rows bigint")


def new_run_log(spark: SparkSession, load_runs: DataFrame, new_runs: str) -> DataFrame:
    """The run log a following run reads: the logged attempts plus this run's attempts."""
    return load_runs.unionByName(read_relation(spark, new_runs, LOAD_RUNS).select(*load_runs.columns))


def failed_checks(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_relation(spark, f"{output_dir}/quality_report").where(~F.col("passed"))
