"""The corpus pipeline from end to end on small tables made here."""

import random

import corpus_pipeline
from hindcast.llm.curriculum import mix_plan, mix_sources
from hindcast.session import new_work_dir
from tests.llm.texts import ODD, edited, prose, words


def test_every_stage_decides(spark):
    rng = random.Random(20)
    texts = [prose(rng, rng.randrange(80, 200), 5000) for _ in range(60)]
    item = prose(rng, 40, 5000)
    rows = [(i, t, "en", "ab"[i % 2]) for i, t in enumerate(texts)]
    rows += [(100 + i, edited(rng, texts[i], 1), "en", "a") for i in range(10)]  # near copies
    rows += [(200 + i, f"{prose(rng, 60, 5000)} {item} {prose(rng, 30, 5000)}", "en", "b") for i in range(5)]  # leaks
    rows += [(300 + i, t, None, None) for i, t in enumerate(ODD)] + [rows[0], rows[0], (31, texts[0], "en", "a"), (None, texts[2], "en", "a")]
    folder = new_work_dir(spark, "pipeline-test")
    spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, lang string, source string, shard_note string").write.parquet(
        f"{folder}/documents.parquet"
    )
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "text", "lang", "source", "shard_note", "shard"} <= set(out.columns)
    found = out.collect()
    ids = {r.doc_id for r in found}
    # Source b is to have two thirds of the mix, so all its clean documents are used; source a gives way.
    assert set(range(1, 60, 2)) <= ids <= set(range(60))
    assert all(0 <= r.shard < 40 for r in found)
    assert [name for name, _ in corpus_pipeline.STAGES][:3] == ["quality rules", "near duplicates", "benchmark decontamination"]


def test_rows_of_one_id_are_mixed_by_their_own_text(spark):
    rng = random.Random(21)
    rows = [(i % 40, prose(rng, rng.randrange(5, 60)), "abc"[i % 3]) for i in range(120)] + [(None, "no id", "a"), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = sum(r.taken for r in mix_plan(docs).collect())
    assert sum(len(words(r.text)) for r in mix_sources(docs).collect()) == taken
