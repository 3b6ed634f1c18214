"""Placing documents in shards by weighted hash draws down a tree of regions, racks and shards."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hindcast.llm.numbering import running


@dataclass(frozen=True)
class Shard:
    """One leaf of the tree; its weight counts for its rack and region too."""

    shard: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(shards: int, racks: int = 2, per_rack: int = 4) -> list[Shard]:
    """Shards 0 to ``shards - 1`` of equal weight, filling rack after rack and region after region."""
    size = racks * per_rack
    return [Shard(s, f"region-{s // size}", f"rack-{s % size // per_rack}") for s in range(shards)]


def with_new_shard(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard in a region of its own.

    No existing subtree changes its weight, so documents move only into the new shard.
    """
    number = max((s.shard for s in tree), default=-1) + 1
    return [*tree, Shard(number, f"added-{number}", "rack-0", weight)]


def _draw(key: Column, children: dict[str, float], path: str) -> Column:
    """The child that wins the draw: each waits a random time with a rate of its weight, the first wins.

    A child's time depends only on the key, its own path and its weight, so a
    changed weight moves documents between that child and the others only.
    """
    waits = []
    for name, weight in sorted(children.items()):
        # 53 bits of the hash, moved off 0, as a number between 0 and 1.
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{name}")), 11).cast("double") + 0.5) / float(1 << 53)
        waits.append(F.struct((-F.ln(unit) / F.lit(float(weight))).alias("wait"), F.lit(name).alias("name")))
    return F.array_min(F.array(*waits))["name"] if len(waits) > 1 else F.lit(next(iter(children)))


def _weights(tree: list[Shard], level) -> dict[str, float]:
    out: dict[str, float] = {}
    for s in tree:
        out[level(s)] = out.get(level(s), 0.0) + s.weight
    return out


def _choose(cases: dict[str, Column], by: Column) -> Column:
    out = None
    for name, value in cases.items():
        out = F.when(by == name, value) if out is None else out.when(by == name, value)
    return out


def place(docs: DataFrame, tree: list[Shard], key: str = "doc_id", prefix: str = "") -> DataFrame:
    """``docs`` with columns region, rack and shard (each after ``prefix``), replacing any of that name.

    Shards of weight 0 get nothing.  Only ``key`` and the tree decide: equal
    keys share a shard, null keys too, and re-runs agree.  When weights
    change, only documents of subtrees whose weight changed can leave or
    enter them.
    """
    tree = [s for s in tree if s.weight > 0]
    if not tree:
        raise ValueError("the tree has no shard with a weight")
    region, rack, shard = f"{prefix}region", f"{prefix}rack", f"{prefix}shard"
    regions = {r: [s for s in tree if s.region == r] for r in dict.fromkeys(s.region for s in tree)}
    racks = {f"{r}/{k}": [s for s in own if s.rack == k] for r, own in regions.items() for k in dict.fromkeys(s.rack for s in own)}
    id_ = F.col(key)
    out = docs.withColumn(region, _draw(id_, _weights(tree, lambda s: s.region), ""))
    out = out.withColumn(
        rack, _choose({r: _draw(id_, _weights(own, lambda s: s.rack), r) for r, own in regions.items()}, F.col(region))
    )
    leaves = {path: _draw(id_, _weights(own, lambda s: str(s.shard)), path) for path, own in racks.items()}
    return out.withColumn(shard, _choose(leaves, F.concat_ws("/", F.col(region), F.col(rack))).cast("int"))


def shard_manifest(docs: DataFrame, tree: list[Shard]) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot, grown_shard) for every row of ``docs`` (doc_id, text, ...).

    ``size`` is the text's UTF-8 bytes plus 16 for its record header; a null
    text has none.  ``slot`` numbers the rows of a shard from 0 without gaps.
    ``grown_shard`` is the shard once ``with_new_shard`` has been applied.
    Other columns are ignored, whatever their names.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = place(place(rows, tree), with_new_shard(tree), prefix="grown_").drop(
        "region", "rack", "grown_region", "grown_rack"
    )
    order = [F.xxhash64("doc_id"), F.col("doc_id"), F.col("text_crc32"), F.col("size")]
    return running(placed, "shard", order, F.lit(1).cast("long"), "slot")
