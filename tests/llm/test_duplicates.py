import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from hindcast.llm import near_duplicates as nd
from hindcast.llm.near_duplicates import drop_near_duplicates, near_duplicates
from hindcast.llm import repeated_passages
from hindcast.llm.repeated_passages import remove_repeated_passages
from hindcast.operators.components import star_components
from tests.llm.texts import ODD, edited, prose, words

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, width):
    w = words((text or "").translate(UPPER))
    return {tuple(w[i : i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set())


def brute_groups(rows, width, percent):
    sets = [(i, shingles(t, width)) for i, t in rows]
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for (i, a), (j, b) in combinations(sets, 2):
        if a and b and 100 * len(a & b) >= percent * len(a | b):
            x, y = find(i), find(j)
            root[max(x, y)] = min(x, y)
    return sorted((i, len(s), find(i), find(i) == i) for i, s in sets)


def corpus(seed):
    rng = random.Random(seed)
    originals = [prose(rng, rng.randrange(30, 300)) for _ in range(25)]
    texts = originals + [edited(rng, t, k) for t in originals[:15] for k in (0, 1, 2, 4, 7)]
    texts += [originals[3]] * 12 + [edited(rng, originals[4], rng.randrange(9)) for _ in range(60)]
    texts += ODD + ["one two", "One  TWO"]
    rng.shuffle(texts)
    return list(enumerate(texts, 5))


def test_groups_equal_comparing_all_pairs(spark):
    rows = corpus(3)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("cluster", F.lit(1))
    for width in (4, 5):
        got = sorted(tuple(r) for r in near_duplicates(docs, width, 80).collect())
        assert got == brute_groups(rows, width, 80)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", 2000)
    rows = corpus(4)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, 80)
    assert sorted(tuple(r) for r in got.collect()) == brute_groups(rows, 4, 80)


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(3, "a b c d e f", "x"), (1, "A b c d e f", "y"), (2, None, None), (None, "q", "z")], "doc_id long, text string, kept string")
    assert {r.doc_id for r in drop_near_duplicates(docs).collect()} == {1, 2, None}
    assert drop_near_duplicates(docs).columns == docs.columns
    assert drop_near_duplicates(docs.limit(0)).count() == 0
    assert near_duplicates(docs.union(docs)).count() == 8


def test_exact_repeats_are_gone_afterwards(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "other text"), (2, "and another"), (None, "a b c d e f"), (None, "lone"), (None, "lone"), (3, None), (3, None)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(1, "a b c d e f"), (2, "other text"), (2, "and another"), (None, "lone"), (3, None)]))


def test_few_loosely_similar_documents_are_compared(spark):
    rng = random.Random(9)
    # A made-up form letter: a third of every text is the same.
    form = prose(rng, 60, 5000)
    texts = [(i, f"{form} {prose(rng, 65, 5000)}") for i in range(400)]
    sketches = spark.createDataFrame(texts, "doc_id long, text string").mapInArrow(
        nd._sketches(5), "class_id long, n_shingles long, key_a long, key_b long, groups array<long>"
    )
    sizes = Counter(r.component for r in star_components(nd._meeting(sketches)).collect())
    assert sum(sizes.values()) < len(texts) / 4


def test_links_equal_all_pairs():
    rng = random.Random(10)
    base = rng.sample(range(1000), 60)
    sets = [np.array(sorted({*rng.sample(base, rng.randrange(40, 60)), *rng.sample(range(1000, 1100), rng.randrange(9))}), dtype=np.uint64) for _ in range(120)]
    for percent in (60, 80, 95):
        joined = nd.links_within(sets, percent)
        root = list(range(len(sets)))
        for a, b in joined:
            assert 100 * len(np.intersect1d(sets[a], sets[b])) >= percent * len(np.union1d(sets[a], sets[b]))
            root = [root[a] if r == root[b] else r for r in root]
        near = [(a, b) for a, b in combinations(range(len(sets)), 2) if 100 * len(np.intersect1d(sets[a], sets[b])) >= percent * len(np.union1d(sets[a], sets[b]))]
        assert all(root[a] == root[b] for a, b in near) and len(joined) < len(sets)


def brute_removal(rows, window):
    first, out = set(), {}
    for i, text in sorted(rows):
        w = words(text)
        gone = [False] * len(w)
        for k in range(len(w) - window + 1):
            key = tuple(w[k : k + window])
            if key in first:
                gone[k : k + window] = [True] * window
            first.add(key)
        out[i] = (len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g))
    return out


def test_repeated_passages_equal_a_scan_of_all_windows(spark):
    rng = random.Random(5)
    passages = [prose(rng, n) for n in (19, 20, 21, 60)]
    texts = []
    for _ in range(120):
        parts = [prose(rng, rng.randrange(1, 80), 200) for _ in range(3)]
        texts.append(" ".join(x for p in parts for x in (p, rng.choice(passages + [""]))))
    texts += texts[:9] + [edited(rng, t, 2) for t in texts[:20]] + ODD
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).withColumn("starts", F.lit(0))
    for window in (20, 5):
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(docs, window).collect()}
        assert got == brute_removal(rows, window)


def test_crowded_prefixes_are_lengthened(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "GROUP_STARTS", 500)
    monkeypatch.setattr(repeated_passages, "SORTED", 7)
    rng = random.Random(15)
    often = prose(rng, 30)
    rows = [(i, f"{prose(rng, 40, 50)} {often if i % 3 else ''} {prose(rng, 25, 5000)}") for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(docs).collect()} == brute_removal(rows, 20)


def test_windows_with_equal_hashes_are_told_apart():
    words = np.array([1, 2, 3, 4, 1, 2, 3, 5, 1, 2, 3, 4], dtype=np.uint64)
    node = repeated_passages._nodes(words, np.array([0, 4, 8]), 4)
    assert node[0] == node[2] != node[1]


def test_removed_stretches_are_maximal(spark):
    rng = random.Random(6)
    shared = prose(rng, 50, 5000)
    docs = spark.createDataFrame([(1, f"aa {shared} bb"), (2, f"cc dd {shared} ee"), (None, shared)], "doc_id long, text string")
    got = {r.doc_id: r.passages for r in remove_repeated_passages(docs).collect()}
    assert got == {1: [], 2: [[2, 52]], None: []}
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_repeated_rows_and_ids_keep_the_first_copy_of_a_passage(spark):
    rng = random.Random(7)
    shared, other = prose(rng, 50, 5000), prose(rng, 30, 5000)
    rows = [(1, shared), (1, shared), (2, f"start {shared}"), (3, shared), (3, f"{other} {shared} the end"), (3, other), (4, None), (4, "")]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    removed = sorted((r.doc_id, r.n_words, r.n_removed) for r in found)
    assert removed[:3] == [(1, 50, 0), (1, 50, 0), (2, 51, 50)] and removed[-2:] == [(4, 0, 0), (4, 0, 0)]
    # The passage goes from both longer texts; of the other one, one copy stays.
    assert sum(r[2] for r in removed[3:6]) == 50 + 50 + 30
    assert " ".join(other.split()) in {r.kept_text for r in found} | {r.kept_text.removesuffix(" the end") for r in found}


def test_small_pieces_of_a_group_are_hashed_together(monkeypatch):
    rng = random.Random(16)
    shared = prose(rng, 40, 5000)
    rows = [(i, f"{prose(rng, 30, 5000)} {shared if i % 2 else ''} {prose(rng, 30, 5000)}") for i in range(200)]
    batches = [
        pa.RecordBatch.from_arrays([pa.array([i for i, _ in some]), pa.array([0] * len(some), pa.int32()), pa.array([t for _, t in some])], names=["doc_id", "text_no", "text"])
        for some in (rows[k : k + 5] for k in range(0, len(rows), 5))
    ]
    sent = pa.Table.from_batches(repeated_passages._deal(20, 3, np.zeros(repeated_passages.COUNTED, dtype=bool))(iter(batches))).sort_by("part")
    calls = []
    monkeypatch.setattr(repeated_passages, "chunks", lambda texts, hashed=repeated_passages.chunks: calls.append(len(texts)) or hashed(texts))
    found = [r for b in repeated_passages._repeats(20)(iter(sent.combine_chunks().to_batches())) for r in b.to_pylist()]
    seen, repeated = set(), set()
    for i, text in rows:
        w = words(text)
        windows = [tuple(w[k : k + 20]) for k in range(len(w) - 19)]
        repeated |= {(i, k) for k, x in enumerate(windows) if x in seen}
        seen.update(windows)
    assert {(r["doc_id"], k) for r in found for k in range(r["opening"], r["closing"] + 1)} == repeated
    assert sum(calls) > 20 * len(calls)


def test_bytes_sent_stay_level_as_groups_multiply():
    rng = random.Random(8)
    texts = [prose(rng, rng.randrange(50, 300), 5000) for _ in range(2000)]
    batch = pa.RecordBatch.from_arrays(
        [pa.array(range(len(texts))), pa.array([0] * len(texts), pa.int32()), pa.array(texts)], names=["doc_id", "text_no", "text"]
    )
    sent = [sum(b.nbytes for b in repeated_passages._deal(20, parts, np.full(repeated_passages.COUNTED, parts > 10))(iter([batch]))) for parts in (10, 100_000, 10_000_000)]
    # Once every stretch of words goes to a group of its own, more groups send hardly more.
    assert max(sent) < 4.3 * sum(len(t.encode()) for t in texts) and sent[2] < 1.1 * sent[1]
