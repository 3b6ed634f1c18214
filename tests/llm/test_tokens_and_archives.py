import gzip
import hashlib
import base64
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from hindcast.llm.archives import normalise_archives, read_archives, write_archives
from hindcast.llm.token_counts import count_tokens
from tests.llm.texts import ODD, prose


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_counts_equal_encoding_whole_texts(spark, vocabulary):
    from tokenizers import Tokenizer

    rng = random.Random(1)
    texts = [*ODD, "a<|endoftext|>b <|endoftext|>, don't 12'll", *(prose(rng, rng.randrange(1, 400)) for _ in range(60))]
    rows = list(enumerate(texts)) + [(0, "repeated id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_tokens", F.lit("clash"))
    got = sorted(tuple(r) for r in count_tokens(docs, vocabulary, batch_bytes=500).collect())
    one = Tokenizer.from_file(vocabulary)
    expected = [(i, len((t or "").encode()), len(one.encode(t or "", add_special_tokens=False).ids)) for i, t in rows]
    assert got == sorted(expected)
    assert count_tokens(docs.limit(0), vocabulary).count() == 0


def test_vocabularies_that_keep_white_space_are_refused(spark, vocabulary):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    with pytest.raises(ValueError):
        count_tokens(docs, vocabulary.replace("word_bpe_49k", "byte_bpe_50k"))


def test_archives_give_back_every_page(spark, tmp_path):
    rng = random.Random(2)
    pages = [(i, f"http://example.com/a b/{i}?q=é", f"<p>{prose(rng, 40)}</p>") for i in range(40)]
    pages += [(100 + i, None, "<p>copy</p>") for i in range(30)]
    pages += [(200, "http://x/\r\nEvil: 1", None), (201, "u", ""), (None, "u", "<p>no id</p>")]
    # Payloads that look like records of their own.
    pages += [(300, "u", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.0"), (301, "u", "\r\n\r\nWARC/1.")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    write_archives(df, f"{tmp_path}/streams")
    assert normalise_archives(spark, f"{tmp_path}/streams", f"{tmp_path}/records") == len(pages)
    got = {r.page_id: r for r in read_archives(spark, f"{tmp_path}/records").collect()}
    assert len(got) == len(pages)
    by_payload = {}
    for i, _, html in pages:
        by_payload.setdefault(html or "", []).append(i)
    for i, url, html in pages:
        body = (html or "").encode()
        r, ids = got[i], [x for x in by_payload[html or ""] if x is not None]
        assert r.payload_bytes == len(body)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        original = max(ids, default=None)
        assert (r.record_type, r.refers_to) == (("response", None) if original in (i, None) else ("revisit", original))
        assert r.payload == (None if r.record_type == "revisit" else html or "")
    assert got[200].url == "http://x/%0D%0AEvil:%201"


def test_every_record_is_a_gzip_member_at_its_offset(spark, tmp_path):
    # A foreign archive: one stream over the whole file, its last record cut short.
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:%d>\r\nContent-Length: 5\r\n\r\nWARC/\r\n\r\n"
    (tmp_path / "in").mkdir()
    whole = b"".join(record % i for i in range(3))
    (tmp_path / "in/one.warc.gz").write_bytes(gzip.compress(whole + (record % 3)[:-7]))
    assert normalise_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out") == 4
    data = (tmp_path / "out/one.warc.gz").read_bytes()
    index = [json.loads(x) for x in (tmp_path / "out/one.index.json").read_text().splitlines()]
    parts = [gzip.decompress(data[e["offset"] : e["offset"] + e["length"]]) for e in index]
    assert parts[:3] == [record % i for i in range(3)]
    assert [e["complete"] for e in index] == [True, True, True, False]
    assert gzip.decompress(data) == b"".join(parts)
