import collections
import zlib

import pytest
from pyspark.sql import functions as F

from hindcast.llm import curriculum
from hindcast.llm.curriculum import SCHEDULES, mix_plan, mix_sources, source_targets, training_time
from hindcast.llm.jobs import training_mix
from hindcast.llm.shard_tree import Shard, even_tree, place, shard_manifest, with_new_shard
from tests.llm.texts import ODD, words


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, ODD[i % len(ODD)] if i % 3 else "w " * (i % 50), ["b", "a", None, "é"][min(i % 7, 3)]) for i in range(3000)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("shard", F.lit("old"))


def test_manifest_places_numbers_and_grows(spark, docs):
    rows = shard_manifest(docs, even_tree(40)).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(rows) == 3000
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.size == len(texts[r.doc_id].encode()) + 16
        assert r.text_crc32 == zlib.crc32(texts[r.doc_id].encode())
        assert r.grown_shard in (r.shard, 40)
    assert set(slots) == set(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(40 <= len(s) <= 120 for s in slots.values())
    assert 40 <= sum(r.grown_shard == 40 for r in rows) <= 110


def test_weights_decide_shares_and_confine_movement(spark):
    ids = spark.range(40000).withColumnRenamed("id", "doc_id")
    tree = [Shard(0, "eu", "a"), Shard(1, "eu", "a", 2), Shard(2, "eu", "b"), Shard(3, "us", "a", 4), Shard(4, "us", "b", 0)]
    before = {r.doc_id: r.shard for r in place(ids, tree).collect()}
    counts = collections.Counter(before.values())
    for shard, share in {0: 1 / 8, 1: 2 / 8, 2: 1 / 8, 3: 4 / 8}.items():
        assert abs(counts[shard] / 40000 - share) < 0.01
    assert 4 not in counts
    # Weight moves between two racks of one region: the other region keeps its documents.
    moved = [Shard(0, "eu", "a"), Shard(1, "eu", "a", 1), Shard(2, "eu", "b", 2), *tree[3:]]
    after = {r.doc_id: r.shard for r in place(ids, moved).collect()}
    assert all((before[i] == 3) == (after[i] == 3) for i in before)
    assert all(before[i] == after[i] or after[i] == 2 or before[i] == 1 for i in before)
    assert len(with_new_shard(tree)) == 6
    with pytest.raises(ValueError):
        place(ids, [])


def brute_targets(sizes):
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    total, fixed = sum(sizes.values()), {}
    while True:
        rest = [s for s in order if s not in fixed]
        left = total - sum(fixed.values())
        share = {s: left * weight[s] / sum(weight[x] for x in rest) for s in rest}
        over = [s for s in rest if share[s] > 3 * sizes[s]]
        if not over:
            return fixed | share
        fixed |= {s: 3.0 * sizes[s] for s in over}


def test_targets_equal_resharing_step_by_step(spark):
    for sizes in (
        {"a": 1000, "b": 10, "c": 100, None: 5, "Z": 0, "é": 300},
        {"a": 5},
        {"a": 0, "b": 0},
        {c: (i * 37) % 100 for i, c in enumerate("qwertyuiopasdf")},
    ):
        df = spark.createDataFrame(list(sizes.items()), "source string, size long")
        got = {r.source: r.target for r in source_targets(df).collect()}
        assert got == pytest.approx(brute_targets(sizes))


def test_mix_meets_its_targets(spark, docs):
    rows = mix_plan(docs).collect()
    texts = {r.doc_id: r for r in docs.collect()}
    assert len(rows) == 3000
    taken, target = collections.Counter(), {}
    for r in rows:
        assert r.size == len(words(texts[r.doc_id].text))
        assert r.taken == r.size * len(r.times) and len(r.times) <= 3
        assert all(0 <= t <= 1 for t in r.times)
        taken[texts[r.doc_id].source] += r.taken
        target[texts[r.doc_id].source] = r.target
    for source, goal in target.items():
        assert abs(taken[source] - goal) <= 50
    assert sorted(map(tuple, ((r.doc_id, r.taken) for r in mix_plan(docs.repartition(7)).collect()))) == sorted((r.doc_id, r.taken) for r in rows)
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(len(r.times) for r in rows)
    assert mix_sources(docs.limit(0)).count() == 0


def test_training_mix_reports_the_mixed_texts(spark, tmp_path, monkeypatch):
    # Made-up documents: three sources, one of them null, with a null text and an empty one among them.
    rows = [(i, ("a", "b", None)[i % 3], " ".join(f"w{i}" for _ in range(i % 7 + 1))) for i in range(60)]
    docs = spark.createDataFrame([*rows, (60, "a", None), (61, "b", "")], "doc_id long, source string, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    plan = sorted(mix_plan(docs).collect())
    assert sorted(training_mix(spark, str(tmp_path)).collect()) == plan
    # Texts that the mix lacks are not reported as taken.
    used = next(r.doc_id for r in plan if r.taken)
    monkeypatch.setattr(curriculum, "mix_sources", lambda *args: mix_sources(*args).where(F.col("doc_id") != used))
    held = {r.doc_id: r.taken for r in training_mix(spark, str(tmp_path)).collect()}
    assert held == {r.doc_id: r.taken if r.doc_id != used else 0 for r in plan}


def test_training_time_inverts_cumulative_demand(spark):
    for phases in SCHEDULES.values():
        shares = [i / 20 for i in range(21)]
        df = spark.createDataFrame([(s, phases) for s in shares], "share double, phases array<double>")
        for r in df.select("share", training_time(F.col("share"), F.col("phases")).alias("t")).collect():
            quarter, part = min(int(r.t * 4), 3), r.t * 4 - min(int(r.t * 4), 3)
            assert (sum(phases[:quarter]) + part * phases[quarter]) / sum(phases) == pytest.approx(r.share, abs=1e-9)
