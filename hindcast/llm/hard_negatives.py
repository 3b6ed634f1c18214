"""Hard negatives: rows of another label that score just below an anchor's own positives.

Anchors and rows meet in blocks of bounded size.  Inside a block, several rows
are packed into one: their components, made non-negative, are laid side by side
in separate bit fields of a wide integer.  One multiplication per component of
the anchor then serves all packed rows, and the fields of the sum hold their
exact scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hindcast.llm.vectors import all_finite, matrix, one_row_per_id
from hindcast.session import new_work_dir

#: Rows and anchors of one block; a task holds one block of each.
BLOCK_ROWS, BLOCK_ANCHORS = 1 << 15, 1 << 15
#: Scores computed at once.
TILE_ANCHORS, TILE_ROWS = 256, 8192
#: Whole numbers up to 2**53 are exact in a double, which is multiplied fastest.
WIDE_BITS = 53


class PackedRows:
    """Rows ready to be scored against anchors: exact inner products, several to a multiplication."""

    def __init__(self, rows: np.ndarray, anchors: np.ndarray):
        self.rows = rows
        self.low, self.anchor_low = int(rows.min()), int(anchors.min())
        largest = rows.shape[1] * (int(rows.max()) - self.low) * (int(anchors.max()) - self.anchor_low)
        self.bits = max(1, largest.bit_length())
        self.fields = WIDE_BITS // self.bits
        if self.fields:
            spare = -len(rows) % self.fields
            biased = np.concatenate([rows - self.low, np.zeros((spare, rows.shape[1]), dtype=np.int64)])
            places = np.int64(1) << (self.bits * np.arange(self.fields))
            self.packed = (biased.reshape(-1, self.fields, rows.shape[1]) * places[:, None]).sum(axis=1).astype(float).T
            self.row_sums = rows.sum(axis=1)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Inner product of every anchor with every row."""
        if not self.fields:
            # Too wide for one field: 64-bit arithmetic wraps, and what fits in 64 bits comes out right.
            return anchors @ self.rows.T
        wide = ((anchors - self.anchor_low).astype(float) @ self.packed).astype(np.int64)
        shifts = self.bits * np.arange(self.fields)
        fields = (wide[:, :, None] >> shifts) & ((1 << self.bits) - 1)
        scores = fields.reshape(len(anchors), -1)[:, : len(self.rows)]
        # (a - u)(r - v) summed is a.r - v sum(a) - u sum(r) + d u v.
        offset = anchors.sum(axis=1)[:, None] * self.low - anchors.shape[1] * self.low * self.anchor_low
        return scores + offset + self.row_sums * self.anchor_low


def _first(group: np.ndarray, score: np.ndarray, ident: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores of every group, ties by smaller id."""
    order = np.lexsort((ident, -score, group))
    sorted_group = group[order]
    begins = np.concatenate([[True], sorted_group[1:] != sorted_group[:-1]]) if len(order) else np.zeros(0, bool)
    rank = np.arange(len(order)) - np.maximum.accumulate(np.where(begins, np.arange(len(order)), 0))
    return order[rank < count]


def _best_in_block(
    anchors: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, allowed, low: np.ndarray, high: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, range, row, score): the first ``count`` rows of each anchor and score range.

    ``low`` and ``high`` hold the score ranges of each anchor as columns;
    ``allowed(anchor places, row places)`` tells which pairs count.  Rows come
    by rising id, so once a range is full, only higher scores can enter.
    """
    packed = [PackedRows(rows[k : k + TILE_ROWS], anchors) for k in range(0, len(rows), TILE_ROWS)]
    ranges = low.shape[1]
    found = []
    for a in range(0, len(anchors), TILE_ANCHORS):
        part = slice(a, a + TILE_ANCHORS)
        least, most = low[part].copy(), high[part]
        held = [np.zeros(0, np.int64)] * 3
        for k, tile in enumerate(packed):
            scores = tile.scores(anchors[part])
            wanted = scores >= least.min(axis=1)[:, None]
            wanted &= scores <= most.max(axis=1)[:, None]
            wanted &= allowed(np.arange(a, a + len(scores)), slice(k * TILE_ROWS, k * TILE_ROWS + scores.shape[1]))
            anchor, row = np.nonzero(wanted)
            score = scores[anchor, row]
            group = [held[0]]
            place = [held[1]]
            value = [held[2]]
            for r in range(ranges):
                inside = (score >= least[anchor, r]) & (score <= most[anchor, r])
                group.append(anchor[inside] * ranges + r)
                place.append(row[inside] + k * TILE_ROWS)
                value.append(score[inside])
            held = [np.concatenate(x) for x in (group, place, value)]
            best = _first(held[0], held[2], row_ids[held[1]], count)
            held = [x[best] for x in held]
            full = np.flatnonzero(np.bincount(held[0], minlength=least.size) == count)
            # The kept entries are sorted by group, so the last of each full group is its lowest.
            last = np.searchsorted(held[0], full, side="right") - 1
            least.reshape(-1)[full] = held[2][last] + 1
        found.append((held[0] // ranges + a, held[0] % ranges, held[1], held[2]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _deal(rows: DataFrame, anchors: DataFrame, by: list[str]) -> tuple[DataFrame, DataFrame, list[str]]:
    """Both sides in blocks, each row block once with each anchor block of the same ``by`` columns."""

    def blocks(table: DataFrame, size: int, name: str) -> DataFrame:
        return table.groupBy(*by).agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name))

    counts = blocks(rows, BLOCK_ROWS, "row_blocks").join(blocks(anchors, BLOCK_ANCHORS, "anchor_blocks"), by)

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.col(f"{own}_blocks")).cast("int").alias(f"{own}_block")
        every = F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(f"{other}_block")
        placed = table.join(counts, by).select(*table.columns, block, every)
        # Fresh columns: both sides come from one table, and the planner must tell them apart.
        return placed.toDF(*placed.columns)

    return dealt(rows, "row", "anchor"), dealt(anchors, "anchor", "row"), [*by, "row_block", "anchor_block"]


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, steps: int = 256
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each anchor and positive.

    ``embeddings`` needs vec_id, embedding and label; ``is_anchor`` picks the
    anchors by these columns.  A row's score is its inner product with the
    anchor, both taken as whole numbers of ``1 / steps``; ties go to the
    smaller id.  An anchor's positives are its first ``positives`` other rows
    of the same label.  Its negatives for one of them are the first
    ``negatives`` rows of other labels that score no more than the positive,
    and at least ``least_percent`` of it.

    All rows are scored against all anchors, in blocks, so nothing is missed.
    Rows take no part if the id, the label or the vector is null or the vector
    isn't finite throughout, is empty, or differs in length from the anchor's.
    Of rows that repeat an id, the smallest label and vector counts.  Anchors
    without positives or negatives give no row, nor does an empty table.
    """
    usable = embeddings.where(F.col("label").isNotNull() & all_finite(F.col("embedding")) & (F.size("embedding") > 0))
    # Stored once: both searches read it, for their rows and for their anchors.
    folder = new_work_dir(embeddings.sparkSession, "labelled-vectors")
    single = one_row_per_id(usable.select("vec_id", "label", "embedding"), "vec_id")
    single.withColumn("width", F.size("embedding")).write.parquet(folder)
    rows = embeddings.sparkSession.read.parquet(folder)
    anchors = rows.where(is_anchor)

    def whole(table: pa.Table) -> np.ndarray:
        return np.floor(matrix(table.column("embedding")).astype(float) * steps).astype(np.int64)

    def positives_of(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        mine, others = left, right.sort_by("vec_id")
        names = ["vec_id", "positive_id", "positive_score"]
        if not len(mine) or not len(others):
            return pa.table([pa.array([], pa.int64())] * 3, names=names)
        own, ids = (t.column("vec_id").to_numpy() for t in (mine, others))
        limit = np.iinfo(np.int64)
        low, high = np.full((len(mine), 1), limit.min), np.full((len(mine), 1), limit.max)
        anchor, _, row, score = _best_in_block(
            whole(mine), whole(others), ids, lambda a, r: own[a][:, None] != ids[r], low, high, positives
        )
        return pa.table([own[anchor], ids[row], score], names=names)

    def negatives_of(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        mine, others = left, right.sort_by("vec_id")
        names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
        if not len(mine) or not len(others):
            return pa.table([pa.array([], pa.int64())] * 5, names=names)
        own, ids = (t.column("vec_id").to_numpy() for t in (mine, others))
        # Labels as numbers, whatever their type.
        labels = pa.chunked_array([*mine.column("label").chunks, *others.column("label").chunks]).combine_chunks()
        codes = labels.dictionary_encode().indices.to_numpy()
        lists = mine.column("positives").to_pylist()
        high = np.full((len(mine), positives), -1)
        for k, held in enumerate(lists):
            high[k, : len(held)] = [p["positive_score"] for p in held]
        # Without overflow: the least whole score with 100 * score >= least_percent * positive.
        low = high // 100 * least_percent - (-(high % 100) * least_percent // 100)
        # No score is in the range of a negative or missing positive.
        low[high < 0] = np.iinfo(np.int64).max
        anchor, at, row, score = _best_in_block(
            whole(mine), whole(others), ids,
            lambda a, r: codes[a][:, None] != codes[len(mine) :][r], low, high, negatives,
        )
        chosen = [lists[a][p]["positive_id"] for a, p in zip(anchor.tolist(), at.tolist())]
        return pa.table([own[anchor], pa.array(chosen, pa.int64()), ids[row], high[anchor, at], score], names=names)

    def meet(anchors: DataFrame, rows: DataFrame, by: list[str], work, schema: str) -> DataFrame:
        right, left, keys = _deal(rows, anchors, by)
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(work, schema)

    found = meet(anchors, rows, ["width", "label"], positives_of, "vec_id long, positive_id long, positive_score long")
    order = Window.partitionBy("vec_id").orderBy(F.desc("positive_score"), "positive_id")
    own = (
        found.withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= positives)
        .groupBy("vec_id")
        .agg(F.sort_array(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("positives"))
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    return (
        meet(anchors.join(own, "vec_id"), rows, ["width"], negatives_of, schema)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
