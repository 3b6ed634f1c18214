"""Mixing sources to target weights that change over the course of training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hindcast.llm.numbering import running

#: A document is used this many times at most.
MAX_REPEATS = 3
WORDS = r"[^\x20\x09-\x0D]+"
#: Relative weight of a source in each quarter of training, by its overall weight:
#: light sources come mostly early, heavy ones mostly late.
SCHEDULES = {1: [4.0, 3.0, 2.0, 1.0], 2: [1.0, 1.0, 1.0, 1.0], 3: [1.0, 2.0, 3.0, 4.0]}


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target, phases) from ``sizes`` (source, size): one row per source.

    Sources in code-point order, null last, weigh 1, 2, 3 and again from 1.
    They share the total size by weight; a target stops at ``MAX_REPEATS``
    times its source's size and the excess is shared again.  That fixed point
    is found at once: sources are sorted by size over weight, and those that
    fill up before the common level are capped.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = totals.withColumn("weight", (F.row_number().over(named) - 1) % len(SCHEDULES) + 1)
    room = (MAX_REPEATS * F.col("source_size")).cast("double")
    filled = Window.orderBy(room / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(0, Window.unboundedFollowing)
    levels = weighted.withColumn(
        "level",
        (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(room).over(before), F.lit(0.0)))
        / F.sum("weight").over(rest),
    )
    open_ = levels.withColumn("place", F.row_number().over(filled)).withColumn(
        "open", F.when(room / F.col("weight") > F.col("level"), F.struct("place", "level"))
    )
    schedules = F.create_map(*[x for k, v in SCHEDULES.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    level = F.coalesce(F.min("open").over(Window.partitionBy())["level"], F.lit(float("inf")))
    return open_.withColumn("level", level).select(
        "source",
        "source_size",
        F.least(room, F.col("level") * F.col("weight")).alias("target"),
        F.element_at(schedules, F.col("weight")).alias("phases"),
    )


def training_time(share: Column, phases: Column) -> Column:
    """When a source has met ``share`` of its demand, as a part of the whole training from 0 to 1.

    Weights are constant inside each phase, so cumulative demand is a broken
    line; this is its inverse.
    """
    total = F.aggregate(phases, F.lit(0.0), lambda a, x: a + x)
    start = F.struct(share.cast("double").alias("left"), F.lit(0.0).alias("time"))
    walked = F.aggregate(
        phases,
        start,
        lambda a, x: F.struct(
            F.greatest(a["left"] - x / total, F.lit(0.0)).alias("left"),
            (a["time"] + F.when(x > 0, F.least(a["left"] * total / x, F.lit(1.0))).otherwise(F.signum(a["left"]))).alias("time"),
        ),
    )
    return walked["time"] / F.size(phases)


def mix_plan(docs: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, taken, times) for every row of ``docs`` (doc_id, text, source, ...).

    A source passes whole as often as fits its target; then documents in hash
    order are taken once more until the rest is met, to within half a
    document.  ``taken`` is the words used, repeats counted, and ``times`` the
    training time of each use.  Null and empty texts have size 0; they are
    taken like the others and add nothing.  Repeated rows are taken each.
    Re-runs agree.
    """
    return _planned(docs).drop("source", "text_hash")


def _planned(docs: DataFrame) -> DataFrame:
    rows = docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), word_count(F.col("text")).alias("size"))
    targets = source_targets(docs.select("source", word_count(F.col("text")).alias("size")))
    order = [F.xxhash64("doc_id", F.lit("mix")), F.col("doc_id"), F.col("size")]
    placed = running(rows, "source", order, F.col("size"), "before")
    t = targets.withColumnRenamed("source", "_source")
    joined = placed.join(t, F.col("source").eqNullSafe(F.col("_source")))
    passes = F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    rest = F.col("target") - passes * F.col("source_size")
    uses = (passes + F.when(F.col("before") + F.col("size") / 2 < rest, 1).otherwise(0)).cast("int")
    share = lambda k: F.least(
        F.lit(1.0), (k * F.col("source_size") + F.col("before") + F.col("size") / 2) / F.greatest("target", F.lit(1.0))
    )
    times = F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1)), lambda k: k < F.col("uses")),
        lambda k: training_time(share(k), F.col("phases")),
    )
    return joined.withColumn("uses", uses).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("uses")).alias("taken"), times.alias("times"),
        "source", "text_hash",
    )


def mix_sources(docs: DataFrame, time_column: str | None = None) -> DataFrame:
    """The mixed corpus in training order: one row of ``docs`` for each use, its columns unchanged.

    ``time_column`` names a column to add: when in training the use comes, from 0 to 1.

    Documents that the mix doesn't take are left out, repeated ones come
    several times, and files written from the result follow one another in
    training time.  Rows that repeat a doc_id are used by their own source and
    text; equal rows are each used as often as the most used of them.
    """
    row = {"doc_id": docs["doc_id"], "source": docs["source"], "text_hash": F.xxhash64(docs["text"])}
    plan = _planned(docs).groupBy(*[F.col(c).alias(f"_{c}") for c in row]).agg(F.max("times").alias("_times"))
    uses = docs.join(plan, [value.eqNullSafe(plan[f"_{c}"]) for c, value in row.items()]).withColumn("_time", F.explode("_times"))
    return uses.repartitionByRange("_time", "_doc_id").sortWithinPartitions("_time", "_doc_id").select(
        *docs.columns, *([F.col("_time").alias(time_column)] if time_column else [])
    )


def mix_report(docs: DataFrame, mixed: DataFrame, time_column: str) -> DataFrame:
    """What the corpus ``mixed`` from ``docs`` by ``mix_sources`` holds of every document.

    The columns are those of ``mix_plan``, but words and uses are counted in
    the texts of ``mixed``.  Rows that are equal in ``docs`` are used at the
    same times, and each of them reports these.
    """
    key = {"doc_id": F.col("doc_id"), "source": F.col("source"), "text_hash": F.xxhash64("text")}
    words = word_count(F.col("text"))
    held = mixed.groupBy(*[value.alias(f"_{c}") for c, value in key.items()]).agg(
        F.max(words).alias("_words"), F.sort_array(F.collect_set(time_column)).alias("_times")
    )
    sizes = docs.select(*[value.alias(c) for c, value in key.items()], words.alias("size"))
    targets = source_targets(docs.select("source", words.alias("size"))).withColumnRenamed("source", "_of")
    found = sizes.join(held, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key], "left")
    return found.join(targets, F.col("source").eqNullSafe(F.col("_of"))).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.coalesce(F.col("_words") * F.size("_times"), F.lit(0)).cast("long").alias("taken"),
        F.coalesce("_times", F.array().cast("array<double>")).alias("times"),
    )
