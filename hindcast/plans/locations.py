"""Location identity: names over time, shared names, and the location directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hindcast.operators.components import connected_components


def renamed_locations(history: DataFrame) -> DataFrame:
    """Ids that appear under two or more names (exact text) in the history."""
    named = history.where(F.col("location_id").isNotNull() & F.col("location_name").isNotNull())
    per_name = named.groupBy("location_id", "location_name").agg(
        F.min("ingested_at").alias("_first"), F.max("ingested_at").alias("_last")
    )
    per_id = per_name.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("name_count"),
        F.array_sort(F.collect_list("location_name")).alias("names"),
        F.min("_first").alias("first_seen_at"),
        F.max("_last").alias("last_seen_at"),
    )
    return per_id.where(F.col("name_count") >= 2).select(
        "location_id", "name_count", "names", "first_seen_at", "last_seen_at"
    )


def shared_names(history: DataFrame) -> DataFrame:
    """Names (exact text) used by two or more location ids."""
    pairs = (
        history.where(F.col("location_id").isNotNull() & F.col("location_name").isNotNull())
        .select("location_name", "location_id")
        .distinct()
    )
    per_name = pairs.groupBy("location_name").agg(
        F.count(F.lit(1)).alias("id_count"),
        F.array_sort(F.collect_list("location_id")).alias("location_ids"),
    )
    return per_name.where(F.col("id_count") >= 2)


def location_directory_mismatch(history: DataFrame, locations: DataFrame) -> DataFrame:
    """History ids missing from the location list, or whose listed name never occurs in history."""
    names = (
        history.where(F.col("location_id").isNotNull())
        .select("location_id", "location_name")
        .distinct()
        .groupBy("location_id")
        .agg(F.array_sort(F.collect_list("location_name")).alias("history_names"))
    )
    directory = locations.select("location_id", F.col("location_name").alias("directory_name"))
    joined = names.join(directory, "location_id", "left")
    reason = (
        F.when(F.col("directory_name").isNull(), "unknown_id")
        .when(~F.array_contains("history_names", F.col("directory_name")), "name_differs")
    )
    return (
        joined.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("location_id", "reason", "directory_name", "history_names")
    )


def location_name_history(history: DataFrame) -> DataFrame:
    """Slowly changing record of each id's name: one version per unbroken stretch of one name.

    Repeats within a pull are collapsed first, so the per-id window sees one
    row per (pull, name) -- bounded by the pull calendar, however many
    records a location has.
    """
    seen = (
        history.where(F.col("location_id").isNotNull() & F.col("location_name").isNotNull())
        .select("location_id", "ingested_at", "location_name")
        .distinct()
    )
    order = Window.partitionBy("location_id").orderBy("ingested_at", "location_name")
    starts = seen.withColumn("_prev", F.lag("location_name").over(order)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("location_name"))
    )
    versions = Window.partitionBy("location_id").orderBy("ingested_at", "location_name")
    return starts.select(
        "location_id",
        F.col("ingested_at").alias("valid_from"),
        "location_name",
        F.lead("ingested_at").over(versions).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def normalize_name(c):
    """Name for matching: runs of Unicode white space (NBSP included) become one space; trimmed; lower case."""
    return F.lower(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")))


def location_identity_groups(history: DataFrame, locations: DataFrame) -> DataFrame:
    """Group ids linked, directly or through other ids, by sharing a normalised name.

    Nodes are all non-null ids of history and the location list; a name links
    to an id when one row carries both.  The groups are the connected
    components of the id-name graph, found by distributed star steps.
    """
    def links(df: DataFrame) -> DataFrame:
        return df.where(F.col("location_id").isNotNull() & F.col("location_name").isNotNull()).select(
            "location_id", normalize_name(F.col("location_name")).alias("name_key")
        )

    edges = links(history).unionByName(links(locations)).distinct()
    nodes = (
        history.select("location_id")
        .unionByName(locations.select("location_id"))
        .where(F.col("location_id").isNotNull())
        .distinct()
    )
    groups = connected_components(nodes, edges, "location_id", "name_key")
    size = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(size, "group_id").select("location_id", "group_id", "group_size")
