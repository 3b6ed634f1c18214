import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hindcast.llm import quality
from hindcast.llm.decontamination import contaminated_windows, drop_contaminated
from hindcast.llm.preferences import format_preferences
from hindcast.llm.quality import keep_good, quality_report
from tests.llm.texts import ODD, edited, prose, words


def brute_counts(text):
    text = text or ""
    w = words(text)
    windows = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
    often, covered, lines = Counter(windows), set(), [x for x in text.split("\n") if words(x)]
    for i, x in enumerate(windows):
        if often[x] > 1:
            covered |= set(range(i, i + 5))
    return (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


@pytest.fixture(scope="module")
def graded(spark):
    """Prose of two sources, and junk of one of them."""
    rng = random.Random(7)
    good = [prose(rng, rng.randrange(12, 400), 4000) for _ in range(400)]
    noisy = [" ".join(f"{w}{rng.choice(['###', '$$$', '%%%'])}" for w in words(prose(rng, 150))) for _ in range(15)]
    rows = [(i, t, "en", None if i % 2 else "web") for i, t in enumerate(good)]
    rows += [(1000 + i, t, "en", "web") for i, t in enumerate(noisy)]
    line = prose(rng, 6).replace("\n", " ")
    rows += [(2000 + i, t, None, "odd") for i, t in enumerate([*ODD, f"{line}\n{line}\n {line}\n\n{prose(rng, 60)}", "a b c d e f a b c d e x y z a"])]
    return rows


def test_counts_and_verdicts(spark, graded):
    docs = spark.createDataFrame(graded, "doc_id long, text string, lang string, source string").withColumn("n_words", F.lit("clash"))
    report = {r.doc_id: r for r in quality_report(docs).collect()}
    assert len(report) == len(graded)
    for i, text, *_ in graded:
        r = report[i]
        counts = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert counts == brute_counts(text), i
        assert r.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert not (r.base_failed and r.kept)
    assert all(report[i].kept for i in range(400))
    assert not any(report[1000 + i].kept for i in range(15))
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in report.items() if r.kept}
    assert keep_good(docs.limit(0)).count() == 0
    again = docs.where("doc_id < 3 or doc_id = 1001").withColumn("doc_id", F.when(F.col("doc_id") > 0, 1))
    assert sorted((r.doc_id or 0, r.text) for r in keep_good(docs.union(again)).where("doc_id is null or doc_id = 1").collect()) == sorted(
        [(0, graded[0][1]), (1, graded[1][1]), (1, graded[1][1]), (1, graded[2][1])]
    )


def test_cores_have_the_smallest_determinant(spark):
    rng = np.random.default_rng(5)
    rows = []
    for g in range(6):
        # Eight documents around one point and six far from it.
        near, far = rng.normal(0, [150, 600, 200, 250], (8, 4)), rng.normal(0, 300, (6, 4)) + 4000 * rng.choice([-1, 1], 4)
        rows += [("en", str(g), False, *map(int, x)) for x in [*near, *far]]
    names = list(quality.USUAL_SPREAD)
    schema = f"lang string, source string, whole boolean, {', '.join(f'{n} long' for n in names)}"
    usual = np.diag([(s / quality.UNIT) ** 2 for s in quality.USUAL_SPREAD.values()])
    log_det = lambda covariance: np.linalg.slogdet(covariance * quality.CORE_FACTOR + usual)[1]
    differences = []
    for r in quality.smallest_cores(spark.createDataFrame(rows, schema)).collect():
        x = np.array([row[3:] for row in rows if row[1] == r.source], dtype=float)
        every = min(log_det(np.cov(x[list(half)].T, bias=True)) for half in combinations(range(14), r.n))
        found = np.array([[r[f"c_{a}_{b}"] if f"c_{a}_{b}" in r else r[f"c_{b}_{a}"] for b in names] for a in names])
        differences.append(log_det(found) - every)
        assert r.n in (7, 8) and abs(r.m_symbols) < 1000
    # Steps can end beside the smallest core, but never far from it.
    assert len(differences) == 6 and min(differences) > -1e-6 and max(differences) < 0.7 and sorted(differences)[3] < 0.1, differences


def test_plans_do_not_grow_from_step_to_step(spark, monkeypatch):
    rng = np.random.default_rng(6)
    rows = [("en", "web", False, *map(int, rng.normal(0, 400, 4))) for _ in range(60)]
    schema = f"lang string, source string, whole boolean, {', '.join(f'{n} long' for n in quality.USUAL_SPREAD)}"
    joins, stored = [], quality._stored

    def counted(groups):
        if "gain" in groups.columns:
            joins.append(groups._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter"))
        return stored(groups)

    monkeypatch.setattr(quality, "_stored", counted)
    quality.smallest_cores(spark.createDataFrame(rows, schema))
    assert len(joins) > 2 and len(set(joins[1:])) == 1, joins


def test_junk_is_rejected_where_it_is_common(spark):
    rng = random.Random(9)
    # Made-up junk: a page of symbols that a source holds many copies of, and sources with nothing else.
    junk = " ".join(f"{w}###" for w in words(prose(rng, 150, 4000)))
    rows = [(i, prose(rng, rng.randrange(100, 300), 4000), "en", "web") for i in range(70)]
    rows += [(100 + i, junk, "en", "web") for i in range(30)]
    rows += [(200, junk, "en", "one"), (201, junk, "en", "two"), (202, junk, "en", "two"), (203, rows[0][1], "en", "good")]
    report = quality_report(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {r.doc_id for r in report if r.kept} == {*range(70), 203}


def test_short_texts_stay_among_long_ones(spark):
    rng = random.Random(10)
    rows = [(i, prose(rng, 1200, 4000), "en", "web") for i in range(60)] + [(100 + i, prose(rng, 20, 4000), "en", "web") for i in range(5)]
    report = quality_report(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert len(report) == 65 and all(r.kept for r in report)


def test_benchmark_items_are_found_inside_documents(spark):
    rng = random.Random(8)
    items = [(i, prose(rng, rng.randrange(15, 60), 5000)) for i in range(30)] + [(90, None), (91, ""), (92, "short one"), (0, None)]
    docs, expected = [], set()
    for i in range(60):
        text = prose(rng, 200, 5000)
        if i % 3 == 0:
            item = i % 30
            text += " " + items[item][1].upper() + " " + prose(rng, 50, 5000)
            expected.add((i, item))
        docs.append((i, text))
    # One replaced word at the end of a long item still leaves four fifths of its shingles.
    long = max(items[:30], key=lambda x: len(words(x[1])))
    docs.append((70, f"{prose(rng, 30, 5000)} {' '.join(words(long[1])[:-1])} other words follow here"))
    expected.add((70, long[0]))
    # Half an item is no leak.
    docs.append((71, " ".join(words(long[1])[: len(words(long[1])) // 2]) + " " + prose(rng, 40, 5000)))
    docs += [(80, "Short ONE"), (81, "a short one here")] + [(100 + i, t) for i, t in enumerate(ODD)] + [(None, items[1][1])]
    expected.add((80, 92))
    d = spark.createDataFrame(docs, "doc_id long, text string").withColumn("code", F.lit(0))
    b = spark.createDataFrame(items, "item_id long, text string")
    found = contaminated_windows(d, b).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    texts = dict(docs)
    for r in found:
        if r.similarity == 1:
            assert words(texts[r.doc_id].lower())[r.start_word : r.start_word + r.n_words] == words(dict(items[:33])[r.item_id].lower())
    clean = drop_contaminated(d, b)
    # The text without an id goes too.
    assert clean.columns == d.columns and clean.count() == len(docs) - len({i for i, _ in expected}) - 1
    assert contaminated_windows(d, b.limit(0)).count() == 0
    assert contaminated_windows(d.limit(0), b).count() == 0


def test_edited_copies_of_items_that_share_text_are_found(spark):
    rng = random.Random(11)
    text = words(prose(rng, 59, 5000))
    edit = [*text[:30], "replaced", *text[31:]]
    docs = spark.createDataFrame([(1, " ".join([*words(prose(rng, 40, 5000)), *edit, *words(prose(rng, 40, 5000))]))], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(text))], "item_id long, text string")
    found = contaminated_windows(docs, items).collect()
    assert sorted((r.item_id, r.start_word, r.similarity) for r in found) == [(1, 40, round(50 / 60, 9)), (2, 40, round(50 / 60, 9))]


def test_copies_with_one_replaced_word_are_all_found(spark):
    rng = random.Random(12)
    texts = [words(prose(rng, 59, 5000)) for _ in range(400)]
    items = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "item_id long, text string")
    docs = spark.createDataFrame([(i, " ".join([*t[:30], "replaced", *t[31:]])) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated_windows(docs, items).collect()} == {(i, i) for i in range(400)}


def all_windows(docs, items, width=5, least=0.8):
    """Every window of every document compared with every item as long: {(doc, item): similarity}."""
    def shingles(w):
        return {tuple(w[k : k + width]) for k in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)}

    texts = {(i, tuple(words((t or "").lower()))) for i, t in items if i is not None and words(t)}
    holders = {}
    for i, w in texts:
        for s in shingles(w):
            holders.setdefault(s, set()).add(i)
    best = {}
    for i, w in texts:
        weights = {s: 1 / len(holders[s]) for s in shingles(w)}
        usual = sum(weights.values()) / len(weights)
        for d, t in docs:
            t = words((t or "").lower())
            for at in range(max(1, len(t) - width + 1) if d is not None and t else 0):
                part = shingles(t[at : at + len(w)])
                common = sum(weights[s] for s in part if s in weights)
                every = sum(weights.values()) + sum(1 / len(holders[s]) if s in holders else usual for s in part) - common
                if common / every >= least:
                    best[d, i] = max(best.get((d, i), 0), round(common / every, 9))
    return best


def test_found_items_equal_a_comparison_of_all_windows(spark):
    rng = random.Random(21)
    items = [(i, prose(rng, rng.randrange(8, 50), 3000)) for i in range(25)]
    items += [(3, items[5][1]), (3, prose(rng, 30, 3000)), (30, items[6][1] + " and more at the end"), items[7], (None, "no id at all here now")]
    docs = []
    for i in range(60):
        w = words(items[i % len(items)][1])
        for _ in range(i % 4):
            w[rng.randrange(len(w))] = f"edit{rng.randrange(99)}"
        docs.append((i, " ".join([*words(prose(rng, 40, 3000)), *w, *words(prose(rng, 20, 3000))])))
    docs += [docs[0], docs[0], (1, docs[2][1]), (None, docs[0][1]), (99, " ".join(prose(rng, 9000, 3000).split()) + " " + items[2][1])]
    d = spark.createDataFrame(docs, "doc_id long, text string")
    b = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in contaminated_windows(d, b).collect()}
    assert found == all_windows(docs, items)


def test_repeated_rows_are_judged_once_and_by_their_own_text(spark):
    rng = random.Random(31)
    item = words(prose(rng, 50, 5000))
    half = " ".join([*item[:29], *words(prose(rng, 60, 5000))])
    whole = " ".join(item)
    docs = spark.createDataFrame([(1, half), (1, half), (1, half), (2, whole), (2, "clean"), (None, whole), (None, "none")], "doc_id long, text string")
    items = spark.createDataFrame([(1, whole)], "item_id long, text string")
    assert [(r.doc_id, r.similarity) for r in contaminated_windows(docs, items).collect()] == [(2, 1.0)]
    assert sorted((r.doc_id or 0, r.text) for r in drop_contaminated(docs, items).collect()) == sorted([(1, half)] * 3 + [(2, "clean"), (0, "none")])


def test_no_broadcast_grows_with_the_benchmark(spark):
    rng = random.Random(41)
    rows = [(i, prose(rng, 40, 5000)) for i in range(50)]
    docs, items = (spark.createDataFrame(rows, f"{k} long, text string") for k in ("doc_id", "item_id"))
    plan = contaminated_windows(docs, items)._jdf.queryExecution().executedPlan().toString()
    # The join on block values sorts both sides instead of sending all variants to the driver.
    assert any("SortMergeJoin" in line and "block" in line for line in plan.splitlines())


def test_preferences_share_one_prompt(spark):
    # Made-up chat turns.
    u, a, b = ("user", "Hi?"), ("assistant", "Yes."), ("assistant", "No.")
    cases = [
        ([u, a], [u, b], 1),
        ([u, a, u, a], [u, a, u, b], 3),
        ([u, a, u, a], [u, b], 1),
        ([u, a], [u, a], 2),
        ([u, a], [u], 1),
        ([a], [b], 0),
        ([], [u], 0),
        (None, [u, a], 0),
        ([(None, None), a], [(None, None), b], 1),
    ]
    schema = "id long, chosen array<struct<role string, text string>>, rejected array<struct<role string, text string>>, prompt string"
    df = spark.createDataFrame([(i, c, r, "clash") for i, (c, r, _) in enumerate(cases)], schema)
    got = {r.id: r for r in format_preferences(df).collect()}
    render = lambda turns: "".join(f"<|start|>{r or ''}\n{t or ''}<|end|>\n" for r, t in turns or [])
    for i, (chosen, rejected, shared) in enumerate(cases):
        r = got[i]
        assert r.shared_turns == shared
        for turns, segments in ((chosen, r.chosen_segments), (rejected, r.rejected_segments)):
            assert r.prompt + "".join(s.text for s in segments) == render(turns)
            wanted = [f"{t}<|end|>\n" for role, t in (turns or [])[shared:] if role == "assistant"]
            assert [s.text for s in segments if s.trained] == wanted
    plan = format_preferences(df)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
