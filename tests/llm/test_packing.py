import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from hindcast.llm import packing
from tests.llm.texts import ODD, prose


def test_bins_are_the_tightest_that_fit():
    rng = random.Random(1)
    for capacity in (1, 7, 64, 100):
        lengths = sorted((rng.randint(1, capacity) for _ in range(500)), reverse=True)
        bins, rooms = packing.OpenBins(capacity), []
        for n in lengths:
            fits = [r for r in rooms if r >= n]
            number, offset = bins.place(n)
            if fits:
                assert rooms[number] == min(fits)
            else:
                assert number == len(rooms)
                rooms.append(capacity)
            assert offset == capacity - rooms[number]
            rooms[number] -= n


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def odd_texts():
    rng = random.Random(2)
    # Special strings, white space that doesn't separate words, and combining marks, all made up.
    return [*ODD, "a<|endoftext|>b it's <|startoftext|>", "no break line don't", "J̌ ǰ H̱a", "ΣΑΣ İ", prose(rng, 9000), prose(rng, 300)]


def test_pieces_hold_the_tokens_of_whole_texts(spark, vocabulary):
    from tokenizers import Tokenizer

    texts = odd_texts()
    tokenizer = Tokenizer.from_file(vocabulary)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    held = {}
    for r in packing.token_pieces(docs, vocabulary, capacity=512, end_id=7).orderBy("doc_id", "piece").collect():
        ids = np.frombuffer(bytes(r.ids), dtype="<u4").tolist()
        assert r.length == len(ids) and r.start == len(held.setdefault(r.doc_id, [])) and r.piece == r.start // 512
        held[r.doc_id] += ids
    assert held == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 7] for i, t in enumerate(texts)}


def test_sequences_are_full_and_without_gaps(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_SEQUENCES", 200)
    rng = random.Random(3)
    lengths = [min(100, int(rng.expovariate(0.05)) + 1) for _ in range(8000)] + [100] * 50 + [30] * 3000
    # A third of the rows are equal.
    rows = spark.createDataFrame([(5 if n == 30 else i, n, "x") for i, n in enumerate(lengths)], "doc_id long, length long, offset_before string")
    packed = packing.pack(rows, capacity=100).collect()
    assert sorted((r.doc_id, r.length) for r in packed) == sorted((r.doc_id, r.length) for r in rows.collect())
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 100
    assert len(sequences) <= 1.02 * sum(lengths) / 100 + 1
    assert packing.pack(rows.limit(0), capacity=100).count() == 0


def test_checksums_of_pieces(spark, vocabulary):
    docs = spark.createDataFrame([(1, "two words")], "doc_id long, text string")
    row = packing.token_pieces(docs, vocabulary).select("ids", F.crc32("ids").alias("crc")).first()
    assert row.crc == zlib.crc32(bytes(row.ids))
