"""Versioned tables written by streaming queries, and how to read them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hindcast.operators.topn import latest_per_key
from hindcast.sources.tables import relation_exists

BATCH_COLUMN = "_batch"


def write_batch(df: DataFrame, batch_id: int, target: str, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows as partition ``_batch=<batch_id>`` of ``target``, below ``partition_by`` if given.

    Dynamic partition overwrite makes a re-run of the same batch (after a
    failure between writing and committing) replace its earlier output.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    (
        df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH_COLUMN)
        .parquet(target)
    )


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])


def read_versions(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """Every version of every row of a versioned table, with the batch that wrote it."""
    return spark.read.schema(_with_batch(schema)).parquet(target)


def read_all(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """Every row ever written to a versioned table (append-only tables)."""
    return read_versions(spark, target, schema).drop(BATCH_COLUMN)


def read_current(
    spark: SparkSession, target: str, schema: T.StructType, keys: Sequence[str]
) -> DataFrame:
    """The newest version of every key of a versioned table."""
    return latest_per_key(read_versions(spark, target, schema), keys, BATCH_COLUMN).drop(BATCH_COLUMN)


def write_least(rows: DataFrame, batch_id: int, target: str, schema: T.StructType, value: str, partition: str | None = None) -> None:
    """Keep the least ``value`` of every combination of the other columns of a versioned table; nulls are equal.

    Only combinations that are new, or now have a smaller value, are written,
    and only the partitions that the batch touches are read.  A batch that runs
    again is compared with the batches before it and writes the same rows.
    """
    spark = rows.sparkSession
    keys = [c for c in schema.names if c != value]
    least = rows.groupBy(*keys).agg(F.min(value).alias(value))
    if relation_exists(spark, target):
        stored = read_versions(spark, target, schema).where(F.col(BATCH_COLUMN) < batch_id)
        if partition:
            # A batch touches few partitions, such as days.
            stored = stored.where(F.col(partition).isin([r[0] for r in rows.select(partition).distinct().collect()]))
        stored = stored.select([F.col(c).alias(f"_{c}") for c in schema.names])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]
        least = least.join(stored, [*same, F.col(f"_{value}") <= F.col(value)], "left_anti")
    write_batch(least.select(schema.names), batch_id, target, [partition] if partition else [])


def read_least(spark: SparkSession, target: str, schema: T.StructType, value: str) -> DataFrame:
    """The table kept by ``write_least``: one row for each combination of the other columns."""
    keys = [c for c in schema.names if c != value]
    return read_versions(spark, target, schema).groupBy(*keys).agg(F.min(value).alias(value)).select(schema.names)


def compact(
    spark: SparkSession,
    source: str,
    target: str,
    schema: T.StructType,
    keys: Sequence[str],
    partition_by: Sequence[str] = (),
) -> None:
    """Write the newest version of every key of table ``source`` to the new table ``target``.

    ``source`` stays as it is.  The rows count as older than any batch, so the
    stream can go on with ``target`` and its old checkpoint, also when its
    last batch is run again.
    """
    write_batch(read_current(spark, source, schema, keys), -1, target, partition_by)


def stream_table(spark: SparkSession, folder: str, schema: T.StructType, name: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder``, or of its table ``name``, be that one file or a folder of part files."""
    reader = spark.readStream.schema(schema)
    if name is not None:
        # A pattern, since a plain path to a single file can't be streamed.
        folder = f"{folder.rstrip('/')}/{name}.parque[t]"
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
