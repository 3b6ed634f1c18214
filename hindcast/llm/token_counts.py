"""Token counts of whole texts, without keeping any token."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hindcast.llm.words import chunks


class PieceCounter:
    """Token counts of words, each distinct word encoded once per process.

    White space is a safe place to split: the vocabulary drops it, and no token
    spans it.  Only a hash and a count are remembered per word (10 bytes).
    """

    def __init__(self, vocabulary: str, batch_bytes: int):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.batch_bytes = batch_bytes
        self.known = np.zeros(0, dtype=np.uint64)
        self.counts = np.zeros(0, dtype=np.int32)

    def lengths(self, words: list[bytes]) -> np.ndarray:
        """Encode words in batches of about equal bytes; only the lengths are returned."""
        out: list[int] = []
        batch: list[str] = []
        held = 0
        for word in words:
            if batch and held + len(word) > self.batch_bytes:
                out += map(len, self.tokenizer.encode_batch_fast(batch, add_special_tokens=False))
                batch, held = [], 0
            batch.append(word.decode("utf-8", "replace"))
            held += len(word)
        out += map(len, self.tokenizer.encode_batch_fast(batch, add_special_tokens=False))
        return np.array(out, dtype=np.int32)

    def count(self, texts: pa.Array) -> np.ndarray:
        total = np.zeros(len(texts), dtype=np.int64)
        for chunk in chunks(texts):
            codes, at, back = np.unique(chunk.codes, return_index=True, return_inverse=True)
            place = np.searchsorted(self.known, codes)
            new = np.ones(len(codes), dtype=bool)
            inside = place < len(self.known)
            new[inside] = self.known[place[inside]] != codes[inside]
            if new.any():
                raw = chunk.data.tobytes()
                fresh = self.lengths([raw[chunk.start[k] : chunk.end[k]] for k in at[new]])
                self.known = np.insert(self.known, place[new], codes[new])
                self.counts = np.insert(self.counts, place[new], fresh)
                place = np.searchsorted(self.known, codes)
            running = np.concatenate([[0], np.cumsum(self.counts[place][back], dtype=np.int64)])
            total[chunk.first : chunk.first + len(chunk.bounds) - 1] = np.diff(running[chunk.bounds])
        return total


def _check_vocabulary(vocabulary: str) -> None:
    """Only vocabularies that drop white space can be counted word by word."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    ids = [tokenizer.encode(t, add_special_tokens=False).ids for t in ("one, two\n 3", "one,", "two", "3")]
    if ids[0] != ids[1] + ids[2] + ids[3]:
        raise ValueError("the vocabulary keeps white space; words can't be counted one by one")


def count_tokens(docs: DataFrame, tokenizer_file: str, batch_bytes: int = 1 << 18) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``docs`` (doc_id, text, ...).

    ``tokenizer_file`` is a JSON vocabulary on the machine that runs the
    driver; its text (a few megabytes) travels with the tasks.  Counts equal
    those of encoding each whole text without added tokens, truncation or
    padding; strings of special tokens inside a text count as the vocabulary
    treats them by default.  Null and empty texts count 0 bytes and 0 tokens;
    repeated rows are counted each; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = json.dumps(json.load(f) | {"truncation": None, "padding": None}, ensure_ascii=False)
    _check_vocabulary(vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        counter = PieceCounter(shared.value, batch_bytes)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counter.count(batch.column(2)))],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    rows = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return rows.mapInArrow(count, f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, n_tokens long")
