"""Connected components of a graph held as DataFrames, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hindcast.session import ensure_checkpoint_dir


def _smallest_neighbour(directed: DataFrame) -> DataFrame:
    """(a, b, low): every edge of ``a`` with the smallest of ``a`` and its neighbours.

    The minimum is pre-aggregated and joined back, so a node that holds a large
    share of all edges is a skewed join, which adaptive execution splits.
    """
    lows = directed.groupBy("a").agg(F.min("b").alias("low"))
    return directed.join(lows, "a").select("a", "b", F.least("a", "low").alias("low"))


def star_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    A large-star step links the larger neighbours of each node to the smallest
    one, a small-star step the smaller ones; the graph becomes a forest of
    stars after about log(n) rounds, however long its chains are.  The loop
    ends when a round changes nothing.  Each round is checkpointed in the
    shared folder, so losing an executor repeats one round at most.  Null ends
    and self-links are ignored; an empty graph gives an empty result.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select("a", "b").where(F.col("a") != F.col("b"))
    stars = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            _smallest_neighbour(both)
            .where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .distinct()
        )
        small = _smallest_neighbour(large)
        stars = (
            small.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
            .where(F.col("a") != F.col("b"))
            .distinct()
            .checkpoint()
        )
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    centres = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)


def connected_components(nodes: DataFrame, edges: DataFrame, node: str, key: str) -> DataFrame:
    """Label every node with the smallest node of its component: (node, group_id).

    Two nodes are connected when they share a ``key`` in ``edges`` (node, key),
    directly or through a chain.  Each key links its nodes to the smallest of
    them, which keeps the number of links in proportion to the rows.
    """
    held = edges.select(F.col(node).alias("a"), F.col(key).alias("_key")).where("a is not null and _key is not null")
    lows = held.groupBy("_key").agg(F.min("a").alias("b"))
    found = star_components(held.join(lows, "_key").select("a", "b"))
    labels = nodes.select(F.col(node)).distinct()
    return labels.join(found.withColumnRenamed("node", node), node, "left").select(
        node, F.coalesce("component", F.col(node)).alias("group_id")
    )
