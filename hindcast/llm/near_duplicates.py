"""Near-duplicate documents by MinHash with tensored bands, confirmed on whole shingle sets.

Plain banding needs a fresh group of minhashes for every table.  Here each
document gets a few small groups, and every pair of groups forms one table: 24
groups of 5 minhashes give 276 tables from 120 minhashes instead of 2,760.  Two
documents meet when they agree in any two groups, which at a similarity of 0.8
fails for fewer than one pair in a thousand, and far fewer above.  At 0.4 two in
a hundred meet and at 0.3 two in a thousand, so few documents are compared only
because they share a form letter or a licence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hindcast.llm.words import U, chunks, mix, runs
from hindcast.operators.components import star_components
from hindcast.session import ensure_checkpoint_dir, new_work_dir

GROUPS, GROUP_HASHES = 24, 5
#: Shingles that one comparing task holds at most from each of two blocks.
BLOCK_SHINGLES = 1_000_000
#: Sets that one set is compared with at once.
COMPARED = 256


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The set of ``width``-word shingles of every text, as sorted hashes.

    A-Z count as a-z.  A text with fewer words has its whole word sequence as
    its only shingle; a text without words has an empty set.
    """
    for chunk in chunks(texts, lower=True):
        hashes, inside = chunk.windows(width)
        for i in range(len(chunk.bounds) - 1):
            a, b = int(chunk.bounds[i]), int(chunk.bounds[i + 1])
            if b - a >= width:
                yield np.unique(hashes[a : b - width + 1])
            elif b > a:
                yield np.array([chunk.whole(i)], dtype=U)
            else:
                yield np.zeros(0, dtype=U)


def _sketches(width: int):
    factors = (mix(np.arange(1, GROUPS * GROUP_HASHES + 1, dtype=U)) | U(1))[:, None]
    place = mix(np.arange(GROUP_HASHES, dtype=U) + U(77)) | U(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, groups = [], [], []
            for s in shingle_sets(batch.column(1), width):
                sizes.append(len(s))
                keys.append((mix(s).sum(dtype=U), mix(s ^ U(0xA5A5)).sum(dtype=U)))
                if len(s):
                    low = np.full(len(factors), ~U(0))
                    for k in range(0, len(s), 4096):
                        low = np.minimum(low, mix(s[None, k : k + 4096] * factors).min(axis=1))
                    groups.append((low.reshape(GROUPS, GROUP_HASHES) * place).sum(axis=1, dtype=U))
                else:
                    groups.append(np.zeros(GROUPS, dtype=U))
            key = np.array(keys, dtype=U).reshape(-1, 2).view(np.int64)
            flat = np.array(groups, dtype=U).reshape(-1).view(np.int64)
            offsets = np.arange(0, len(flat) + 1, GROUPS, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(key[:, 0].copy()),
                    pa.array(key[:, 1].copy()),
                    pa.ListArray.from_arrays(offsets, flat),
                ],
                names=["doc_id", "n_shingles", "key_a", "key_b", "groups"],
            )

    return sketch


def _meeting(classes: DataFrame) -> DataFrame:
    """(a, b): each class with the smallest class of every table bucket it is in.

    Groups that a class shares with no other are dropped before tables are
    formed, so only documents with a possible partner reach the second shuffle.
    """
    held = classes.select("class_id", F.posexplode("groups").alias("place", "value"))
    common = held.groupBy("place", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    shared = (
        held.join(common, ["place", "value"])
        .groupBy("class_id")
        .agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("g"))
        .where(F.size("g") > 1)
    )
    tables = shared.select(
        "class_id",
        F.explode(
            F.flatten(
                F.transform(
                    "g",
                    lambda x, i: F.transform(
                        F.slice("g", i + 2, F.size("g")), lambda y: F.xxhash64(x["place"], x["value"], y["place"], y["value"])
                    ),
                )
            )
        ).alias("bucket"),
    )
    least = tables.groupBy("bucket").agg(F.min("class_id").alias("b"), F.max("class_id").alias("top")).where("b < top")
    return (
        tables.join(least.select("bucket", "b"), "bucket")
        .where(F.col("class_id") != F.col("b"))
        .select(F.col("class_id").alias("a"), "b")
        .distinct()
    )


def links_within(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets connected by a similarity of ``percent`` or more.

    Two such sets share one of the rarest shingles of each: of a set of n, one
    of the n - ceil(n * percent / 100) + 1 rarest.  Only pairs that do are
    compared, exactly; pairs already joined through others are left out, so
    there are fewer links than sets.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    codes, back = np.unique(np.concatenate(sets), return_inverse=True)
    often = np.bincount(back, minlength=len(codes))
    rarity = np.empty(len(codes), dtype=np.int64)
    rarity[np.argsort(often, kind="stable")] = np.arange(len(codes))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(n), sizes)
    back = back[np.lexsort((rarity[back], owner))]
    rare = np.arange(len(back)) - bounds[owner] <= sizes[owner] + -sizes[owner] * percent // 100
    rare &= often[back] > 1
    order = np.argsort(back[rare], kind="stable")
    holders, held = owner[rare][order], back[rare][order]
    root = np.arange(n)
    marked = np.zeros(len(codes), dtype=bool)
    found = []
    for x in range(n):
        mine = back[bounds[x] : bounds[x + 1]]
        own = mine[rare[bounds[x] : bounds[x + 1]]]
        if not len(own):
            continue
        lists = zip(np.searchsorted(held, own).tolist(), np.searchsorted(held, own, side="right").tolist())
        others = np.unique(np.concatenate([holders[a:b] for a, b in lists]))
        others = others[root[others] != root[x]]
        marked[mine] = True
        for k in range(0, len(others), COMPARED):
            part = others[k : k + COMPARED]
            part = part[root[part] != root[x]]
            if not len(part):
                continue
            shingles = np.concatenate([back[bounds[y] : bounds[y + 1]] for y in part.tolist()])
            shared = np.add.reduceat(marked[shingles].astype(np.int64), np.cumsum(sizes[part]) - sizes[part])
            for y in part[100 * shared >= percent * (sizes[x] + sizes[part] - shared)].tolist():
                if root[y] != root[x]:
                    found.append((x, y))
                    root[root == root[y]] = root[x]
        marked[mine] = False
    return found


def _confirm(width: int, percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, ["cluster", "i", "j"]):
            ids = rows.column("class_id").to_pylist()
            links = links_within(list(shingle_sets(rows.column("text"), width)), percent) if len(ids) > 1 else []
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[x] for x, _ in links], pa.int64()), pa.array([ids[y] for _, y in links], pa.int64())],
                names=["a", "b"],
            )

    return confirm


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): groups of documents linked by similar shingle sets.

    Two documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of ``percent`` or more; a group is everything reachable
    through links, ``component_id`` is its smallest ``doc_id``, and ``kept``
    marks that document.  ``docs`` needs doc_id and text; other columns are
    ignored.

    Documents with equal sets form one class first.  Classes that meet in a
    MinHash table form clusters, and each cluster is compared whole: large
    clusters are cut into blocks and every two blocks are one task, so memory
    is bounded and no link is lost, while only links that join something leave
    the task.

    Null, empty and blank texts have no shingles and stay alone.  Rows that
    repeat a doc_id count as one document with all its texts.  Rows without a
    doc_id take the group of equal texts, else none, and are then kept.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = texts.mapInArrow(
        _sketches(width), "doc_id long, n_shingles long, key_a long, key_b long, groups array<long>"
    ).checkpoint()
    keys = ["key_a", "key_b", "n_shingles"]
    classes = (
        sketches.where("n_shingles > 0")
        .groupBy(*keys)
        .agg(F.min("doc_id").alias("class_id"), F.any_value("groups").alias("groups"))
        .where("class_id is not null")
    )
    clusters = star_components(_meeting(classes)).select(F.col("node").alias("class_id"), F.col("component").alias("cluster"))
    sized = clusters.join(classes.select("class_id", "n_shingles"), "class_id")
    blocks = sized.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = (
        clusters.join(blocks, "cluster")
        .withColumn("block", F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int"))
        .join(texts.withColumnRenamed("doc_id", "class_id"), "class_id")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("cluster", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "class_id", "text")
    )
    links = (
        members.repartition("cluster", "i", "j")
        .sortWithinPartitions("cluster", "i", "j")
        .mapInArrow(_confirm(width, percent), "a long, b long")
    )
    groups = star_components(links).withColumnRenamed("node", "class_id")
    named = classes.select(*keys, "class_id").join(groups, "class_id", "left")
    joined = sketches.select("doc_id", *keys).join(
        named.select(*keys, F.coalesce("component", "class_id").alias("component")), keys, "left"
    )
    component = F.coalesce("component", "doc_id")
    return joined.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"),
    )


#: Keys from here on stand for rows whose doc_id is null or repeated; the others are documents' own ids.
OWN_KEYS = 1 << 62


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns unchanged.

    The document with the smallest doc_id stays.  Of rows that repeat a doc_id
    and its text one stays.  Different texts under one doc_id, and texts
    without one, are documents of their own, which go before others do.
    """
    rows = _keyed(docs)
    groups = near_duplicates(rows.select(F.col("_key").alias("doc_id"), "text"), width, percent)
    gone = groups.where("not kept").select(F.col("doc_id").alias("_gone"))
    return rows.join(gone, rows["_key"] == gone["_gone"], "left_anti").select(docs.columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` without exact repeats, and with a ``_key`` for every row.

    Only ids are counted across the table; whole rows are compared only if their id repeats or is null.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "repeated-ids")
    again = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 or doc_id is null").select(F.col("doc_id").alias("_id"))
    # Written as a table, so that the planner knows how few there are and doesn't move all texts.
    again.write.parquet(folder)
    again = spark.read.parquet(folder)
    same_id = docs["doc_id"].eqNullSafe(again["_id"])
    own = F.xxhash64("doc_id", "text").bitwiseAND(F.lit(OWN_KEYS - 1)) + OWN_KEYS
    several = docs.join(again, same_id, "left_semi").withColumn("_key", own)
    once = several.groupBy("_key").agg(F.min_by(F.struct(*several.columns), F.xxhash64(*docs.columns)).alias("_row")).select("_row.*")
    return docs.join(again, same_id, "left_anti").withColumn("_key", F.col("doc_id").cast("long")).unionByName(once)
