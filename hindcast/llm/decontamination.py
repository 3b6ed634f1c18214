"""Finding benchmark items inside documents by SimHash over item-sized windows.

A window worth comparing shares at least one whole shingle with some item, so
windows are laid exactly where such a shingle would put the item.  Each window
and item has a 64-bit SimHash.  Hashes are cut into four blocks of 16 bits; of
any two hashes at most 19 bits apart, one block differs in 4 bits at most.
Items are listed under every variant of their blocks with up to 3 bits changed
and windows under those with up to one, so no hash within the radius is missed.
Candidates are then compared by their weighted shingles.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hindcast.session import ensure_checkpoint_dir, new_work_dir

SPACE = r"[\x20\x09-\x0D]+"
BITS, BLOCKS, BLOCK_FLIPS = 64, 4, 4
#: Changed bits listed on the items' side; the rest is listed on the windows' side, which grows with the corpus.
ITEM_FLIPS = 3
RADIUS = BLOCKS * (BLOCK_FLIPS + 1) - 1


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SPACE), "")


def shingle_codes(words: str, width: int) -> Column:
    """Hash of every run of ``width`` words of the array column; all words at once if there are fewer."""
    count = F.greatest(F.size(words) - (width - 1), F.lit(0))
    runs = F.arrays_zip(*[F.slice(words, k + 1, count).alias(f"w{k}") for k in range(width)])
    short = F.when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>"))
    return F.when(F.size(words) >= width, F.transform(runs, lambda r: F.xxhash64(r))).otherwise(short)


def _fingerprints(shingles: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, total, others, print): weight of the listed shingles, number of others, and SimHash of each set of (code, weight) rows."""
    unlisted = F.col("listed").isNull() if "listed" in shingles.columns else F.lit(False)
    votes = [F.sum(F.when(F.getbit("code", F.lit(b)) == 1, F.col("weight")).otherwise(-F.col("weight"))) for b in range(BITS)]
    total = F.sum(F.when(~unlisted, F.col("weight")).otherwise(0.0)).alias("total")
    summed = shingles.groupBy(*keys).agg(total, F.count_if(unlisted).alias("others"), *[v.alias(f"v{b}") for b, v in enumerate(votes)])
    bits = [F.when(F.col(f"v{b}") > 0, F.shiftleft(F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long")) for b in range(BITS)]
    return summed.select(*keys, "total", "others", reduce(lambda a, b: a.bitwiseOR(b), bits).alias("print"))


def _block(k: int) -> Column:
    return F.shiftrightunsigned("print", 16 * k).bitwiseAND(F.lit(0xFFFF)).cast("int")


def _variants(flips: int) -> Column:
    """A row for each block of column ``print`` and each of its values with at most ``flips`` bits changed."""
    masks = F.array(*[F.lit(sum(1 << b for b in bits)) for n in range(flips + 1) for bits in combinations(range(16), n)])

    def changed(k: int) -> Column:
        return F.transform(masks, lambda mask: F.struct(F.lit(k).alias("block"), _block(k).bitwiseXOR(mask).alias("value")))

    return F.inline(F.concat(*[changed(k) for k in range(BLOCKS)]))


def contaminated_windows(docs: DataFrame, benchmark: DataFrame, width: int = 5, least: float = 0.8) -> DataFrame:
    """(doc_id, item_id, start_word, n_words, similarity): the best window of each document and item it contains.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored.  Words are compared in lower case.  A shingle that
    many items share says little, so it weighs one over their number; one that
    no item has weighs as much as those of the compared item do on average.
    Similarity is the weight of shared shingles over that of all.  Windows as
    long as the item are compared; of equal ones the earliest is given.

    Items and documents without words, with a null text or a null id match
    nothing.  Items shorter than ``width`` words are one shingle and match a
    document only if that is its whole text.  Different texts under one id are
    searched each by itself, and the best match is given; repeated rows change
    nothing.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    item, doc, window = ["item_id", "item_text"], ["doc_id", "doc_text"], ["doc_id", "doc_text", "window"]
    items = benchmark.where("item_id is not null").select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = items.withColumn("item_text", F.xxhash64("words")).dropDuplicates(item)
    placed = items.select(*item, F.size("words").alias("length"), F.posexplode(shingle_codes("words", width)).alias("at", "code"))
    rarity = placed.groupBy("code").agg((1.0 / F.count_distinct("item_id")).alias("weight"))
    # Written as a table, so that the planner knows its size and broadcasts it only when small.
    folder = new_work_dir(spark, "benchmark-shingles")
    weighted = placed.join(rarity, "code")
    usual = weighted.select(*item, "code", "weight").distinct().groupBy(*item).agg(F.avg("weight").alias("usual"))
    # The usual weight in quarter powers of two, so that similar items have the same windows.
    level = F.round(4 * F.log2("usual")).cast("int").alias("level")
    weighted.join(usual, item).select("*", level).write.parquet(folder)
    listed = spark.read.parquet(folder)

    texts = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("doc_text"), words_of(F.col("text")).alias("words"))
    places = texts.select(*doc, F.posexplode(shingle_codes("words", width)).alias("place", "code"))
    windows = (
        places.join(listed.select("code", "at", "length", "level").distinct(), "code")
        .select(*doc, F.struct(F.greatest(F.col("place") - F.col("at"), F.lit(0)).alias("start"), "length", "level").alias("window"))
        .groupBy(*doc)
        .agg(F.collect_set("window").alias("windows"))
    )
    cut = (
        texts.join(windows, doc)
        .select(*doc, "words", F.explode("windows").alias("window"))
        .select(*window, F.slice("words", F.col("window.start") + 1, F.col("window.length")).alias("part"))
        .dropDuplicates(window)
        .select(*window, F.explode(F.array_distinct(shingle_codes("part", width))).alias("code"))
        .join(listed.select("code", F.col("weight").alias("listed")).distinct(), "code", "left")
        .withColumn("weight", F.coalesce("listed", F.pow(F.lit(2.0), F.col("window.level") / 4)))
        .checkpoint()
    )
    item_sets = listed.select(*item, "length", "level", "usual", "code", "weight").distinct()
    # An item lays windows of its own length and level wherever it shares a shingle, so no others need comparing with it.
    item_prints = _fingerprints(item_sets, [*item, "length", "level", "usual"]).select(
        *item, "length", "level", "usual", F.col("total").alias("item_total"), F.col("print").alias("item_print"), _variants(ITEM_FLIPS)
    )
    near = (
        _fingerprints(cut, window)
        .select(*window, "window.length", "window.level", "total", "others", "print", _variants(BLOCK_FLIPS - ITEM_FLIPS))
        # Both sides are sorted: the planner can't foresee how many rows the variants make.
        .join(item_prints.hint("merge"), ["length", "level", "block", "value"])
        .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
        .select(*window, (F.col("total") + F.col("others") * F.col("usual")).alias("total"), *item, "item_total")
        .distinct()
    )
    shared = (
        near.join(cut.select(*window, "code"), window)
        .join(item_sets.select(*item, "code", "weight"), [*item, "code"])
        .groupBy("doc_id", "item_id", "doc_text", "item_text", "window", "total", "item_total")
        .agg(F.sum("weight").alias("common"))
    )
    similarity = F.col("common") / (F.col("total") + F.col("item_total") - F.col("common"))
    return (
        shared.withColumn("similarity", F.round(similarity, 9))
        .where(F.col("similarity") >= least)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", -F.col("window.start"), "window.length")).alias("best"))
        .select(
            "doc_id",
            "item_id",
            (-F.col("best.col2")).alias("start_word"),
            F.col("best.length").alias("n_words"),
            "best.similarity",
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text contains a benchmark item, all columns unchanged.

    Every text is judged by itself, whatever its id: rows that repeat an id
    or have none are kept or dropped by their own text.
    """
    keyed = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = contaminated_windows(keyed, benchmark).select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, F.xxhash64(docs["text"]) == found["_found"], "left_anti")
