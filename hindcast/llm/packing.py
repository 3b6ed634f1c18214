"""Packing tokenised documents into training sequences, best fit decreasing."""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hindcast.llm.words import chunks
from hindcast.session import new_work_dir

#: Sequences that one group of pieces fills; a group leaves about one sequence partly empty.
GROUP_SEQUENCES = 8192
#: Words, and pieces of words, whose tokens one process remembers.
REMEMBERED_WORDS, REMEMBERED_PIECES = 1_500_000, 500_000


class WordTokens:
    """Token ids of words, each distinct word and each distinct piece of one encoded once.

    A new batch of words is normalised as one string, which costs a fraction of
    encoding word by word; its pieces then go to the vocabulary's model.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.pieces: dict[str, bytes] = {}
        self._forget()

    def _forget(self) -> None:
        self.codes = np.zeros(0, dtype=np.uint64)
        self.first = np.zeros(0, dtype=np.int64)
        self.count = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _piece(self, piece: str) -> bytes:
        if len(self.pieces) >= REMEMBERED_PIECES:
            self.pieces.clear()
        ids = self.pieces[piece] = array("I", [t.id for t in self.tokenizer.model.tokenize(piece)]).tobytes()
        return ids

    def encode(self, words: list[str]) -> list[bytes]:
        """Token ids of every word as 32-bit integers, as the vocabulary gives them for the word alone."""
        normal, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        written = "\n".join(words)
        joined = normal.normalize_str(written) if normal and split else ""
        if joined.count(" ") != len(words) - 1 or any(t in written for t in self.added):
            if len(words) == 1:
                return [array("I", self.tokenizer.encode(words[0], add_special_tokens=False).ids).tobytes()]
            # White space other than the six separators, or an added token, inside some word.
            half = len(words) // 2
            return self.encode(words[:half]) + self.encode(words[half:])
        out, at, known = [], 0, self.pieces
        pieces = iter(split.pre_tokenize_str(joined))
        piece, (start, _) = next(pieces, ("", (len(joined) + 1, 0)))
        for word in joined.split(" "):
            at += len(word) + 1
            ids = b""
            while start < at:
                ids += known.get(piece) or self._piece(piece)
                piece, (start, _) = next(pieces, ("", (len(joined) + 1, 0)))
            out.append(ids)
        return out

    def _learn(self, codes: np.ndarray, words: list[str]) -> None:
        found = [ids for k in range(0, len(words), 16) for ids in self.encode(words[k : k + 16])]
        count = np.array([len(ids) // 4 for ids in found], dtype=np.int64)
        first = len(self.ids) + np.cumsum(count) - count
        place = np.searchsorted(self.codes, codes)
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), dtype=np.uint32)])
        self.codes, self.first, self.count = (
            np.insert(old, place, new) for old, new in ((self.codes, codes), (self.first, first), (self.count, count))
        )

    def texts(self, column: pa.Array, end_id: int) -> Iterator[np.ndarray]:
        """Ids of every text of the column, followed by ``end_id``."""
        for chunk in chunks(column):
            if len(self.codes) > REMEMBERED_WORDS:
                self._forget()
            codes, at, back = np.unique(chunk.codes, return_index=True, return_inverse=True)
            new = ~np.isin(codes, self.codes, assume_unique=True)
            if new.any():
                self._learn(codes[new], [chunk.data[chunk.start[k] : chunk.end[k]].tobytes().decode() for k in at[new]])
            place = np.searchsorted(self.codes, codes)[back]
            count = self.count[place]
            before = np.concatenate([[0], np.cumsum(count)])
            ids = self.ids[np.repeat(self.first[place] - before[:-1], count) + np.arange(before[-1])]
            bounds = before[chunk.bounds]
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                yield np.append(ids[a:b], np.uint32(end_id))


@lru_cache(maxsize=1)
def _word_tokens(vocabulary: str) -> WordTokens:
    """One for the process, so that its tasks share what they learnt."""
    return WordTokens(vocabulary)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """(doc_id, piece, start, length, ids): the tokens of every document, cut only if longer than ``capacity``.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    integers; a document's tokens are followed by ``end_id``.  ``start`` counts
    its ids before the piece.  Null and empty texts are one piece of the end
    id; repeated rows give their pieces each; other columns are ignored.

    ``tokenizer_file`` is a JSON vocabulary that drops white space, on the
    machine that runs the driver.  Nothing is truncated or padded.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = json.dumps(json.load(f) | {"truncation": None, "padding": None}, ensure_ascii=False)
    whole = Tokenizer.from_str(vocabulary).encode("one, two\n 3", add_special_tokens=False).ids
    if array("I", whole).tobytes() != b"".join(WordTokens(vocabulary).encode(["one,", "two", "3"])):
        raise ValueError("the vocabulary keeps white space; words can't be encoded one by one")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _word_tokens(shared.value)
        for batch in batches:
            row, piece, start, length, ids = [], [], [], [], []
            for k, found in enumerate(tokens.texts(batch.column(1), end_id)):
                for n, a in enumerate(range(0, len(found), capacity)):
                    part = found[a : a + capacity]
                    row.append(k)
                    piece.append(n)
                    start.append(a)
                    length.append(len(part))
                    ids.append(part.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "piece", "start", "length", "ids"],
            )

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, piece int, start long, length long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


class OpenBins:
    """Bins with room left, found by the room they have.

    A segment tree over the amounts 0 to ``capacity`` counts the open bins with
    each; the tightest bin for a piece is the first counted amount at or after
    its length, found by walking up and down the tree once.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.made = 0

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += change
            node >>= 1

    def _tightest(self, length: int) -> int:
        """The smallest room of an open bin that is at least ``length``; -1 if there is none."""
        tree, node = self.open, length + self.leaves
        while not tree[node]:
            # Up to the first subtree on the right of all that was seen.
            while node & 1:
                node >>= 1
            if not node:
                return -1
            node += 1
        while node < self.leaves:
            node *= 2
            if not tree[node]:
                node += 1
        return node - self.leaves

    def place(self, length: int) -> tuple[int, int]:
        """(bin, offset) of a piece put into the tightest open bin, or into a new one."""
        room = self._tightest(length)
        if room < 0:
            number, room, self.made = self.made, self.capacity, self.made + 1
        else:
            number = self.bins[room].pop()
            self._count(room, -1)
        if room > length:
            self.bins[room - length].append(number)
            self._count(room - length, 1)
        return number, self.capacity - room


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with columns sequence_id and offset: where each goes so that few sequences are needed.

    ``pieces`` needs ``length``, between 1 and ``capacity``; its other columns
    stay.  The pieces are dealt at random into groups that fill about
    ``GROUP_SEQUENCES`` sequences each, and a group is packed best fit
    decreasing in one task, so memory stays the same however many pieces there
    are, and at most one sequence in some thousands is lost to grouping.
    Offsets of a sequence leave no gap.  Repeated rows are packed each.
    """
    spark = pieces.sparkSession
    # Stored, so that row numbers, and with them the groups, are the same when a task runs again.
    folder = new_work_dir(spark, "pieces")
    pieces.write.parquet(folder)
    stored = spark.read.parquet(folder)
    total = stored.agg(F.sum("length")).first()[0] or 0
    groups = total // (capacity * GROUP_SEQUENCES) + 1

    def fill(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.drop_columns(["_group"])
        length = rows.column("length").to_numpy()
        bins, number, offset = OpenBins(capacity), np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
        for k in np.argsort(-length, kind="stable").tolist():
            number[k], offset[k] = bins.place(int(length[k]))
        number += key[0].as_py() << 32
        return rows.append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offset))

    schema = stored.schema.add("sequence_id", "long").add("offset", "long")
    dealt = stored.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(fill, schema)
