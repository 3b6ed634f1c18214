"""Quality rules: fixed text rules, then robust outliers among documents of the same language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hindcast.session import ensure_checkpoint_dir, new_work_dir

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
REPEAT_WIDTH = 5
BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Share of a group's documents that the covariance is taken from, and the factor that
#: makes the covariance of that inner share equal to the whole one for normal data.
CORE_SHARE, CORE_FACTOR = 0.5, 2.11
#: Steps end when no group's core has become smaller by more than this, as the logarithm of its determinant.
STABLE = 0.01
#: Documents that the estimate of the whole language counts for in that of a source.
LANGUAGE_WEIGHT = 10
#: Statistics are held as whole multiples of this, so that sums don't depend on row order.
UNIT = 1e-3
#: Spread that clean texts of any group may have, in each statistic; it is added to the group's own.
USUAL_SPREAD = {"word_length": 0.10, "symbols": 0.45, "dup_lines": 0.12, "repeats": 0.14}
#: Symbols in 100 characters that say nothing about a text. They are added to its share, not to its
#: count, so that texts without symbols are alike at any length.
USUAL_SYMBOLS = 0.5
#: Squared distance beyond which a document is rejected.
REJECT_BEYOND = 27.0
#: A source of a language, or the whole language, which has no source.
GROUP = ["lang", "source", "whole"]
#: A group's core as found from one of several starts.
TRIAL = [*GROUP, "start"]
STARTS = 3


def base_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with the five counts of ``BASE``, taken over the whole text.

    n_words: words between white space; word_chars: characters in them;
    n_symbols: characters of ``SYMBOLS``; n_dup_lines: lines with a word that
    equal an earlier line; n_repeat_words: words inside 5-word windows found
    twice or more, the first included.  A null text counts 0 throughout.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.withColumn("_words", F.array_remove(F.split(text, SPACE), "")).withColumn(
        "_lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    )
    hashed = split.withColumn("_codes", F.transform("_words", lambda w: F.xxhash64(w)))
    count = F.greatest(F.size("_codes") - (REPEAT_WIDTH - 1), F.lit(0))
    windows = F.arrays_zip(*[F.slice("_codes", k + 1, count).alias(f"c{k}") for k in range(REPEAT_WIDTH)])
    windowed = hashed.withColumn("_windows", F.transform(windows, lambda w: F.xxhash64(w)))
    # Only texts with a repeated window go on: windows sorted by hash, then the places of equal neighbours.
    pairs = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = F.size(F.array_distinct("_windows")) < F.size("_windows")
    sorted_ = windowed.withColumn("_pairs", F.when(twice, pairs))
    last = F.size("_pairs")
    same = F.zip_with(F.slice("_pairs", 1, last - 1), F.slice("_pairs", 2, last - 1), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    found = sorted_.withColumn("_places", F.sort_array(F.array_distinct(F.flatten(F.array_compact(same)))))
    gaps = F.zip_with("_places", F.slice("_places", 2, F.size("_places")), lambda a, b: F.least(F.lit(REPEAT_WIDTH), b - a))
    repeated = F.aggregate(gaps, F.lit(0), lambda total, g: total + g)
    return (
        found.withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.char_length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("n_repeat_words", F.coalesce(repeated, F.lit(0)).cast("long"))
        .drop("_words", "_lines", "_codes", "_windows", "_pairs", "_places")
    )


def fails_base() -> Column:
    """Too short, or more than a fifth of the words inside repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _statistics() -> dict[str, Column]:
    """The counts as ratios on scales where clean texts spread evenly; short texts lean to the usual value."""
    words = F.col("n_words")
    return {
        "word_length": F.ln((F.col("word_chars") + 180) / (words + 30)),
        "symbols": F.ln(100.0 * F.col("n_symbols") / (F.col("word_chars") + 100) + USUAL_SYMBOLS),
        "dup_lines": F.sqrt(F.col("n_dup_lines") / (words + 30)),
        "repeats": F.sqrt(F.col("n_repeat_words") / (words + 30)),
    }


def _moments(rows: DataFrame) -> DataFrame:
    """Number, means and lower triangle of the covariance for each trial."""
    names = list(USUAL_SPREAD)
    whole = lambda c: F.sum(c.cast("decimal(38,0)")).cast("double")
    sums = rows.groupBy(*TRIAL).agg(
        F.count(F.lit(1)).alias("n"),
        *[whole(F.col(a)).alias(f"s_{a}") for a in names],
        *[whole(F.col(a) * F.col(b)).alias(f"s_{a}_{b}") for i, a in enumerate(names) for b in names[: i + 1]],
    )
    means = {a: F.col(f"s_{a}") / F.col("n") for a in names}
    return sums.select(
        *TRIAL,
        "n",
        *[m.alias(f"m_{a}") for a, m in means.items()],
        *[(F.col(f"s_{a}_{b}") / F.col("n") - means[a] * means[b]).alias(f"c_{a}_{b}") for i, a in enumerate(names) for b in names[: i + 1]],
    )


def _leaning(moments: DataFrame) -> DataFrame:
    """``moments`` with those of each source drawn towards its language, the more the fewer documents it has."""
    values = [c for c in moments.columns if c[:2] in ("m_", "c_")]
    language = moments.where("whole").select(F.col("lang").alias("_lang"), *[F.col(c).alias(f"_{c}") for c in values])
    own = F.col("n") / (F.col("n") + F.when(F.col("whole"), 0).otherwise(LANGUAGE_WEIGHT))
    joined = moments.join(language, F.col("lang").eqNullSafe(F.col("_lang")))
    return joined.select(*GROUP, *[(own * F.col(c) + (1 - own) * F.col(f"_{c}")).alias(c) for c in values])


def _factors(moments: DataFrame) -> DataFrame:
    """``moments`` with the lower triangle of the Cholesky factor of the covariance, the usual spread added.

    ``log_det`` is the logarithm of that covariance's determinant.
    """
    names, out = list(USUAL_SPREAD), moments
    for i, a in enumerate(names):
        for j, b in enumerate(names[: i + 1]):
            cov = F.col(f"c_{a}_{b}") * CORE_FACTOR
            if a == b:
                cov = cov + (USUAL_SPREAD[a] / UNIT) ** 2
            for k in names[:j]:
                cov = cov - F.col(f"l_{a}_{k}") * F.col(f"l_{b}_{k}")
            floor = (0.5 * USUAL_SPREAD[a] / UNIT) ** 2
            out = out.withColumn(f"l_{a}_{b}", F.sqrt(F.greatest(cov, F.lit(floor))) if a == b else cov / F.col(f"l_{b}_{b}"))
    return out.withColumn("log_det", sum((2 * F.ln(f"l_{a}_{a}") for a in names), F.lit(0.0)))


def _stored(groups: DataFrame) -> DataFrame:
    """The small table of a step, written out: its size is then known, and it is broadcast if that is small."""
    folder = new_work_dir(groups.sparkSession, "quality-groups")
    groups.write.parquet(folder)
    return groups.sparkSession.read.schema(groups.schema).parquet(folder)


def _with_group(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    g = groups.withColumnsRenamed({k: f"_{k}" for k in keys})
    on = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return rows.join(g, on, "left").drop(*[f"_{k}" for k in keys])


def _distance(rows: DataFrame, factors: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with their squared Mahalanobis distance, by forward substitution."""
    out = _with_group(rows, factors.select(*keys, *[c for c in factors.columns if c[:2] in ("m_", "l_")]), keys)
    for i, a in enumerate(USUAL_SPREAD):
        rest = F.col(a) - F.col(f"m_{a}")
        for b in list(USUAL_SPREAD)[:i]:
            rest = rest - F.col(f"l_{a}_{b}") * F.col(f"z_{b}")
        out = out.withColumn(f"z_{a}", rest / F.col(f"l_{a}_{a}"))
    total = sum((F.col(f"z_{a}") * F.col(f"z_{a}") for a in USUAL_SPREAD), F.lit(0.0))
    return out.select(*rows.columns, total.alias("distance"))


def _core(rows: DataFrame) -> DataFrame:
    """The ``CORE_SHARE`` of each trial with the smallest distances, in steps of about one percent."""
    step = F.floor(F.ln(F.col("distance") + 1e-3) * 100)
    cut = rows.groupBy(*TRIAL).agg(F.percentile(step, CORE_SHARE).alias("cut"))
    return _with_group(rows, cut, TRIAL).where(step <= F.col("cut")).drop("cut", "distance")


def _starts(rows: DataFrame) -> DataFrame:
    """``rows`` once for each of three starts, with the distance that its first core is chosen by.

    The first measures from the middle of the shortest range that holds half
    of a statistic's values, which fewer than half cannot move far; the second
    from its median, in quartile ranges; the third takes documents at random.
    """
    points = F.array(*[F.lit(k / 20) for k in range(21)])
    spans = rows.groupBy(*GROUP).agg(*[F.percentile(F.col(a), points).alias(f"q_{a}") for a in USUAL_SPREAD])
    halves = lambda q: F.array(*[F.struct((q[k + 10] - q[k]).alias("width"), ((q[k + 10] + q[k]) / 2).alias("middle")) for k in range(11)])
    quartiles = lambda q: F.struct((q[15] - q[5]).alias("width"), q[10].alias("middle"))
    spans = spans.select(
        *GROUP, *[F.array(F.array_min(halves(F.col(f"q_{a}"))), quartiles(F.col(f"q_{a}"))).alias(f"h_{a}") for a in USUAL_SPREAD]
    )

    def near(k: int) -> Column:
        z = {a: (F.col(a) - F.col(f"h_{a}")[k]["middle"]) / F.greatest(F.col(f"h_{a}")[k]["width"] / 1.349, F.lit(s / UNIT)) for a, s in USUAL_SPREAD.items()}
        return sum((x * x for x in z.values()), F.lit(0.0))

    chance = F.pmod(F.xxhash64(*USUAL_SPREAD), F.lit(1000)) + F.lit(1.0)
    trials = F.array(*[F.struct(F.lit(k).alias("start"), d.alias("distance")) for k, d in enumerate((near(0), near(1), chance))])
    return _with_group(rows, _stored(spans), GROUP).select(*rows.columns, F.inline(trials))


def smallest_cores(rows: DataFrame) -> DataFrame:
    """Moments of the half of each group whose covariance has the smallest determinant found.

    Each step takes mean and covariance of a core and makes the nearest
    documents the new core, until no core gets smaller.  Of the cores that the
    starts lead to, the smallest counts.

    Every step measures the documents as they came, with nothing but the last
    step's table, so that its plan doesn't grow with the steps before it.
    """
    trials = rows.select("*", F.explode(F.array(*[F.lit(k) for k in range(STARTS)])).alias("start"))
    rows = _starts(rows)
    found = None
    while True:
        trial = _factors(_moments(_core(rows)))
        if found is None:
            trial = _stored(trial.withColumn("least", F.col("log_det")).withColumn("gain", F.lit(float("inf"))))
        else:
            known = _with_group(trial, found.select(*TRIAL, F.col("least").alias("before")), TRIAL)
            trial = _stored(known.withColumn("least", F.least("log_det", "before")).withColumn("gain", F.col("before") - F.col("log_det")).drop("before"))
        found = trial
        if not (found.agg(F.max("gain")).first()[0] or 0) > STABLE:
            break
        rows = _distance(trials, found, TRIAL)
    moments = [c for c in found.columns if c == "n" or c[:2] in ("m_", "c_")]
    smallest = found.groupBy(*GROUP).agg(F.min_by(F.struct(*moments), F.struct("log_det", "start")).alias("core"))
    return smallest.select(*GROUP, "core.*")


def core_moments(counts: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimates for each language and source, from documents that pass the fixed rules.

    Languages as a whole are estimated alongside, and sources with few
    documents lean on them.  The usual spread is added, so that groups without
    any symbols or repeats don't reject the first one.
    """
    whole = F.struct(F.lit(None).cast("string").alias("source"), F.lit(True).alias("whole"))
    rows = counts.where(~fails_base()).select(
        "lang",
        F.inline(F.array(F.struct(F.col("source").cast("string").alias("source"), F.lit(False).alias("whole")), whole)),
        *[F.round(c / UNIT).cast("long").alias(a) for a, c in _statistics().items()],
    )
    return _stored(_factors(_leaning(_stored(smallest_cores(rows)))))


def judge(counts: DataFrame, moments: DataFrame) -> DataFrame:
    """``counts`` with base_failed, distance and kept."""
    names = counts.columns
    stats = counts.withColumn("whole", F.lit(False)).withColumns({a: F.round(c / UNIT).cast("long") for a, c in _statistics().items()})
    judged = _distance(stats, moments, GROUP).withColumn("base_failed", fails_base())
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= REJECT_BEYOND)
    return judged.withColumn("kept", kept).select(*names, "base_failed", "distance", "kept")


def quality_report(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, source, the base counts, base_failed, distance, kept) for every row of ``docs``.

    A document is kept when it passes the fixed rules and its statistics lie
    near those of its language and source.  Null languages and sources are
    groups of their own; null and empty texts fail the fixed rules; repeated
    rows are judged alike.
    """
    return _judged(docs).drop("text_hash")


def _judged(docs: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(docs.sparkSession)
    counts = base_counts(docs.select("doc_id", "lang", "source", "text", F.xxhash64("text").alias("text_hash"))).drop("text").checkpoint()
    return judge(counts, core_moments(counts))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``quality_report`` keeps, all columns unchanged.

    Rows that repeat a doc_id are kept or left out by their own text.
    """
    row = {"doc_id": F.col("doc_id"), "lang": F.col("lang"), "source": F.col("source"), "text_hash": F.xxhash64("text")}
    good = _judged(docs).where("kept").select(*[F.col(c).alias(f"_{c}") for c in row]).distinct()
    return docs.join(good, [value.eqNullSafe(F.col(f"_{c}")) for c, value in row.items()], "left_semi")
