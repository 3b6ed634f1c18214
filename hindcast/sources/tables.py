"""Reading and writing the stored relations.

A table is addressed either by a filesystem path (any Hadoop URI: a Parquet
directory or file) or by a catalog name ``db.table``.  Reads always apply the
explicit schema of ``hindcast.schemas``; writes report how many rows they wrote
through ``DataFrame.observe`` so the count costs no second pass.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException, PySparkAttributeError, PySparkNotImplementedError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hindcast.schemas import HISTORY, HISTORY_COLUMNS, TABLE_SCHEMAS


def _is_path(target: str) -> bool:
    return "/" in target or ":" in target


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read one named table from a folder of Parquet tables with its fixed schema."""
    schema = schema or TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_relation(spark: SparkSession, target: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a table addressed by path or catalog name."""
    if _is_path(target):
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(target)
    return spark.table(target)


def relation_exists(spark: SparkSession, target: str) -> bool:
    """Whether a table addressed by path or catalog name has been written yet."""
    if not _is_path(target):
        return spark.catalog.tableExists(target)
    try:
        read_relation(spark, target, HISTORY)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def scan_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole appended forecast history, with the eleven history columns."""
    return read_table(spark, tables_dir, "forecast_history", HISTORY).select(*HISTORY_COLUMNS)


def scan_pruned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only ids, names and temperatures of the history; the Parquet scan reads just these."""
    return scan_history(spark, tables_dir).select(
        "location_id", "location_name", "min_temp", "max_temp"
    )


def _ensure_namespace(spark: SparkSession, target: str) -> None:
    parts = target.split(".")
    if len(parts) >= 2:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {'.'.join(parts[:-1])}")


def _replace_partitions(df: DataFrame, target: str) -> None:
    """Overwrite only the partitions of a named table that ``df`` has rows for."""
    conf, key = df.sparkSession.conf, "spark.sql.sources.partitionOverwriteMode"
    before = conf.get(key, "static")
    conf.set(key, "dynamic")
    try:
        df.select(*df.sparkSession.table(target).columns).write.insertInto(target, overwrite=True)
    finally:
        conf.set(key, before)


def _write(
    df: DataFrame,
    target: str,
    mode: str,
    partition_by: tuple[str, ...] = (),
    dynamic: bool = False,
) -> int:
    if partition_by:
        # Cluster rows by partition value before writing, so each partition gets
        # a few files instead of one per task; adaptive execution splits
        # partitions that are too large and merges small ones.
        df = df.hint("rebalance", *partition_by)
    obs = Observation(f"written_{uuid.uuid4().hex}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if dynamic and not _is_path(target) and observed.sparkSession.catalog.tableExists(target):
        _replace_partitions(observed, target)
        return int(obs.get["rows"])
    writer = observed.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if _is_path(target):
        writer.parquet(target)
    else:
        _ensure_namespace(observed.sparkSession, target)
        writer.format("parquet").saveAsTable(target)
    return int(obs.get["rows"])


def sink_append(df: DataFrame, target: str, partition_by: tuple[str, ...] = ()) -> int:
    """Append rows (creating the namespace and table if missing); returns rows written.

    Nothing is deduplicated: appending the same rows twice stores them twice.
    """
    return _write(df, target, "append", partition_by)


def sink_overwrite(df: DataFrame, target: str, partition_by: tuple[str, ...] = ()) -> int:
    """Replace a table in full; returns rows written."""
    return _write(df, target, "overwrite", partition_by)


def sink_overwrite_partitions(df: DataFrame, target: str, partition_by: tuple[str, ...]) -> int:
    """Replace only the partitions that ``df`` has rows for; other partitions stay."""
    return _write(df, target, "overwrite", partition_by, dynamic=True)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over the cluster when its files give fewer splits than there are cores.

    Parsing saved payloads costs far more than moving them, so when a scan
    yields too few input splits (a few large files), a round-robin
    repartition lets every core parse; a scan of many files is left alone.
    """
    try:
        want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        have = df.rdd.getNumPartitions()
    except (PySparkAttributeError, PySparkNotImplementedError):
        # Sessions without direct access to the context (Spark Connect) keep the scan as it is.
        return df
    if have < want:
        return df.repartition(want)
    return df


def publish_views(relations: dict[str, DataFrame], global_views: bool = False) -> list[str]:
    """Register derived relations as named views that SQL and other views can read."""
    for name, df in relations.items():
        if global_views:
            df.createOrReplaceGlobalTempView(name)
        else:
            df.createOrReplaceTempView(name)
    return sorted(relations)
