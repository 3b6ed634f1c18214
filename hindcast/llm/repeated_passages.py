"""Removing passages that already occur earlier in the corpus, with prefix-partitioned suffix trees.

Every position where a whole window of words fits starts a suffix.  Suffixes
are dealt out by a prefix of variable length: it runs to the window's rarest
kind of word, and two words further where that would put too many suffixes
into one group, as a count of all of them shows.  Neighbouring suffixes mostly
share that word, so they travel together and their text is sent once.

Each group then sorts the suffixes that may have a partner and reads from the
common prefix lengths of neighbours which nodes of its tree lie a window deep
or deeper.  All starts below such a node but the earliest are repeats, and
repeats of neighbouring suffixes add up to the maximal repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hindcast.llm.words import U, Chunk, chunks, mix, runs, window_hashes
from hindcast.session import new_work_dir

#: Suffixes that one group gets on average, and the share of them from which a prefix is lengthened.
GROUP_STARTS, LONG_SHARE = 500_000, 0.25
#: Kinds of first words that are counted, however many words there are.
COUNTED = 4096
#: Suffixes that are sorted at once, unless more are equal.
SORTED = 100_000
#: Bytes of received text that are hashed at once, unless one row has more.
TEXT_BYTES = 1 << 16
SHORT_WORD = 5
FRONT = "part int, ids binary, texts binary, bounds binary, gaps binary, words binary"


def _leading(chunk: Chunk, begin: np.ndarray, window: int) -> np.ndarray:
    """The place of each window's leading word: the one with the least hash, long words first, the leftmost of equal ones."""
    least = chunk.codes >> U(1) | ((chunk.end - chunk.start <= SHORT_WORD).astype(U) << U(63))
    place, width = np.arange(len(least)), 1
    while width < window:
        step = min(width, window - width)
        # The least of two overlapping stretches.
        n = len(place) - step
        place = np.where(least[step:] < least[:n], place[step:], place[:n])
        least = np.minimum(least[step:], least[:n])
        width += step
    return place[begin]


def _counts(window: int):
    """Number of suffixes for each kind of leading word, one row per kind and task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTED, dtype=np.int64)
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                begin = np.flatnonzero(chunk.windows(window)[1])
                if len(begin):
                    kind = chunk.codes[_leading(chunk, begin, window)] % U(COUNTED)
                    total += np.bincount(kind.astype(np.int64), minlength=COUNTED)
        kinds = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(total[kinds])], names=["kind", "starts"])

    return count


def _prefixes(chunk: Chunk, begin: np.ndarray, window: int, crowded: np.ndarray) -> np.ndarray:
    """Hash of the end of each suffix's prefix: its leading word, and up to two words after it if that word's kind is crowded."""
    lead = _leading(chunk, begin, window)
    longer = crowded[(chunk.codes[lead] % U(COUNTED)).astype(np.int64)]
    return chunk.spans(lead, np.where(longer, np.minimum(lead + 3, begin + window), lead + 1))


def _opens(*changed: np.ndarray) -> np.ndarray:
    """Where something begins: at the first element, and after every border at which one of ``changed`` is true."""
    return np.concatenate([[0], np.flatnonzero(np.logical_or.reduce(changed)) + 1])


def _segments(begin: np.ndarray, owner: np.ndarray, window: int, *changed: np.ndarray) -> np.ndarray:
    """Where stretches of starts in one text begin whose windows touch."""
    return _opens(np.diff(begin) > window, np.diff(owner) != 0, *changed)


def _flat(column: pa.ChunkedArray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in all rows of a binary column, and how many each row has."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), kind), np.array([len(x) for x in rows]) // np.dtype(kind).itemsize


def _shared(codes: np.ndarray) -> np.ndarray:
    """The places of codes that occur more than once, equal ones side by side."""
    order = np.argsort(codes)
    same = codes[order[1:]] == codes[order[:-1]]
    return order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]


CODEC = "zstd"


def _shrink(words: bytes) -> bytes:
    """Words compressed, after a space that no text of words begins with, unless they are shorter as they are."""
    packed = b" " + len(words).to_bytes(4, "little") + pa.Codec(CODEC, 1).compress(words, asbytes=True)
    return min(packed, words, key=len)


def _whole(sent: bytes) -> bytes:
    return pa.Codec(CODEC).decompress(sent[5:], int.from_bytes(sent[1:5], "little"), asbytes=True) if sent[:1] == b" " else sent


def _later(codes: np.ndarray, *key: np.ndarray) -> np.ndarray:
    """Which starts have the window of a start with a smaller key; a repeated row has equal keys and isn't later."""
    order = np.lexsort((*key[::-1], codes))
    opens = np.ones(len(codes), dtype=bool)
    opens[1:] = codes[order[1:]] != codes[order[:-1]]
    first = order[np.maximum.accumulate(np.where(opens, np.arange(len(codes)), 0))]
    later = np.zeros(len(codes), dtype=bool)
    for part in key:
        later[order] |= part[order] != part[first]
    return later


def _deal(window: int, parts: int, crowded: np.ndarray):
    """Send every suffix to its group; starts already preceded within a chunk travel without their words.

    A row names only the documents that its suffixes are in, so the bytes sent
    stay in proportion to the text however many groups there are.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_ids, all_texts = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            for chunk in chunks(batch.column(2)):
                codes, inside = chunk.windows(window)
                begin = np.flatnonzero(inside)
                if not len(begin):
                    continue
                codes = codes[begin]
                held = slice(chunk.first, chunk.first + len(chunk.bounds) - 1)
                ids, texts, bounds = all_ids[held], all_texts[held], chunk.bounds[:-1].astype("<i4")
                owner = np.searchsorted(chunk.bounds, begin, side="right") - 1
                later, some = np.zeros(len(begin), dtype=bool), _shared(codes)
                later[some] = _later(codes[some], ids[owner[some]], texts[owner[some]], begin[some] - bounds[owner[some]])
                part = (_prefixes(chunk, begin, window, crowded) % U(parts)).astype(np.int64)
                # Later starts come first and form a group of their own, the others one for each part.
                part[later] = -1
                # Small numbers are sorted fastest.
                order = np.argsort(part.astype(np.min_scalar_type(-parts)), kind="stable")
                part, begin, owner = part[order], begin[order], owner[order]
                del codes, later, order
                other = np.diff(part) != 0
                groups = _opens(other)
                # Documents, runs of neighbouring starts and stretches of text are found for all groups at once.
                docs = _opens(other, np.diff(owner) != 0)
                runs_at = _opens(other, np.diff(begin) != 1)
                gaps = np.diff(begin[runs_at], prepend=0)
                first_runs = np.searchsorted(runs_at, groups)
                gaps[first_runs] = begin[groups]
                packed = np.stack([gaps, np.diff(runs_at, append=len(begin))], axis=1).astype("<u4")
                segments = _segments(begin, owner, window, other)
                start, end = chunk.start[begin[segments]], chunk.end[begin[np.append(segments[1:], len(begin)) - 1] + window - 1]
                used = [x[owner[docs]] for x in (ids, texts, bounds)]
                data = chunk.data.tobytes()
                borders = [np.append(np.searchsorted(x, groups), len(x)).tolist() for x in (docs, runs_at, segments)]
                rows = []
                for number, *spans in zip(part[groups].tolist(), *(zip(x, x[1:]) for x in borders)):
                    (a, b), (c, d), (e, f) = spans
                    sent = b"" if number < 0 else _shrink(b" ".join([data[x:y] for x, y in zip(start[e:f].tolist(), end[e:f].tolist())]))
                    number = int(mix(ids[:1].astype(U))[0] % U(parts)) if number < 0 else number
                    rows.append((number, *(x[a:b].tobytes() for x in used), packed[c:d].tobytes(), sent))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int32() if k == 0 else pa.binary()) for k, x in enumerate(zip(*rows))],
                    names=["part", "ids", "texts", "bounds", "gaps", "words"],
                )

    return deal


def _stretches(doc: np.ndarray, text: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """(doc_id, text_no, opening, closing): first and last start of every unbroken run of repeated starts."""
    order = np.lexsort((at, text, doc))
    doc, text, at = doc[order], text[order], at[order]
    opens = np.concatenate([[True], (doc[1:] != doc[:-1]) | (text[1:] != text[:-1]) | (at[1:] > at[:-1] + 1)])
    closes = np.append(opens[1:], True)
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[opens]), pa.array(text[opens]), pa.array(at[opens].astype(np.int32)), pa.array(at[closes].astype(np.int32))],
        names=["doc_id", "text_no", "opening", "closing"],
    )


def _nodes(words: np.ndarray, at: np.ndarray, window: int) -> np.ndarray:
    """The node a window deep that each suffix lies below, as a number; suffixes start at ``at`` in ``words``."""
    suffixes = words[at[:, None] + np.arange(window)]
    order = np.lexsort(suffixes.T[::-1])
    ordered = suffixes[order]
    # The common prefix of neighbours in words, up to one window.
    common = np.logical_and.accumulate(ordered[1:] == ordered[:-1], axis=1).sum(axis=1)
    node = np.zeros(len(at), dtype=np.int64)
    node[order[1:]] = np.cumsum(common < window)
    return node


def _starts(group: pa.Table) -> tuple[np.ndarray, ...]:
    """(begin, owner, doc_id, text_no, at) of every start in the rows of a group.

    ``begin`` is its place in the chunk it came from, ``at`` that in its text;
    ``owner`` tells texts apart and has the number of the row in its upper half.
    """
    packed, counts = _flat(group.column("gaps"), "<u4")
    gaps, length = packed.reshape(-1, 2).T.astype(np.int64)
    counts = counts // 2
    row = np.repeat(np.arange(len(counts)), counts)
    # The gaps of each row are summed up from its own first run.
    total, first = np.cumsum(gaps), np.cumsum(counts) - counts
    opening = total - (total - gaps)[first][row]
    begin = np.repeat(opening - np.cumsum(length) + length, length) + np.arange(length.sum())
    row = np.repeat(row, length) << 32
    (bounds, texts), (ids, _), (numbers, _) = (_flat(group.column(k), kind) for k, kind in (("bounds", "<i4"), ("ids", "<i8"), ("texts", "<i4")))
    text = np.searchsorted((np.repeat(np.arange(len(texts)), texts) << 32) + bounds, row + begin, side="right") - 1
    return begin, row + text, ids[text], numbers[text], (begin - bounds[text]).astype(np.int32)


def _texts(sent: list[bytes]) -> Iterator[pa.Array]:
    """The words of all rows as texts, some rows at a time."""
    some, size = [], 0
    for words in filter(None, sent):
        some.append(_whole(words))
        size += len(some[-1])
        if size >= TEXT_BYTES:
            yield pa.array(some, pa.binary()).cast(pa.string())
            some, size = [], 0
    if some:
        yield pa.array(some, pa.binary()).cast(pa.string())


def _repeats(window: int):
    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, ["part"]):
            begin, owner, doc, text, at = _starts(group)
            sent = group.column("words").to_pylist()
            del group
            # Starts without words are known to be repeats.
            worded = np.array([len(x) > 0 for x in sent])[owner >> 32]
            if not worded.all():
                yield _stretches(doc[~worded], text[~worded], at[~worded])
                begin, owner, doc, text, at = (x[worded] for x in (begin, owner, doc, text, at))
            if not len(begin):
                continue
            opens = _segments(begin, owner, window)
            count = np.diff(opens, append=len(begin))
            length = begin[opens + count - 1] + window - begin[opens]
            # Where each suffix starts in the words of all stretches, one after the other.
            place = begin + np.repeat(np.cumsum(length) - length - begin[opens], count)
            del begin, owner
            words = np.concatenate([piece.codes for some in _texts(sent) for piece in chunks(some)])
            del sent
            # Leaves go first: a suffix whose window has a hash of its own has no partner.
            codes = window_hashes(words, window)[place]
            inner = _shared(codes)
            if not len(inner):
                continue
            opens = np.flatnonzero(np.diff(codes[inner], prepend=codes[inner[:1]] + U(1)) != 0)
            blocks = opens[np.flatnonzero(np.diff(opens // SORTED, prepend=-1))]
            for some in np.split(inner, blocks[1:]):
                later = some[_later(_nodes(words, place[some], window), doc[some], text[some], at[some])]
                if len(later):
                    yield _stretches(doc[later], text[later], at[later])

    return repeats


def _numbered(docs: DataFrame) -> DataFrame:
    """(doc_id, text_no, text) of every row; different texts under one id are numbered from 0, equal rows alike.

    Only ids and hashes are compared across the table, and only repeated ids
    reach the join, which is empty where ids are unique.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("_hash"), "text")
    texts = rows.groupBy("doc_id").agg(F.min("_hash").alias("least"), F.max("_hash").alias("most"))
    several = texts.where("least != most and doc_id is not null").select("doc_id")
    order = Window.partitionBy("doc_id").orderBy("_hash")
    numbers = rows.select("doc_id", "_hash").join(several, "doc_id", "left_semi").distinct().withColumn("text_no", F.row_number().over(order) - 1)
    # Written as a table, so that the planner knows its size and doesn't move the texts to join a few numbers.
    folder = new_work_dir(docs.sparkSession, "repeated-ids")
    numbers.write.parquet(folder)
    numbers = docs.sparkSession.read.parquet(folder)
    return rows.join(numbers, ["doc_id", "_hash"], "left").select("doc_id", F.coalesce("text_no", F.lit(0)).alias("text_no"), "text")


def repeated_starts(rows: DataFrame, window: int = 20) -> DataFrame:
    """(doc_id, text_no, openings, closings): runs of word positions whose next ``window`` words also start earlier in the corpus.

    ``rows`` holds doc_id, text_no and text.  Earlier means in a row with a
    smaller doc_id or text_no, or further up in the same text.  The lists hold the first and the last position of every run.
    Runs end where groups change, so their number follows the repeated text and not
    the number of groups.  Rows without a doc_id are left out.
    """
    kinds = rows.where("doc_id is not null").select("text").mapInArrow(_counts(window), "kind long, starts long")
    # At most one row for each counted kind reaches the driver.
    starts = {r.kind: r.starts for r in kinds.groupBy("kind").agg(F.sum("starts").alias("starts")).collect()}
    parts = max(1, -(-sum(starts.values()) // GROUP_STARTS))
    crowded = np.array([starts.get(k, 0) > LONG_SHARE * GROUP_STARTS for k in range(COUNTED)])
    return (
        rows.where("doc_id is not null")
        .mapInArrow(_deal(window, parts, crowded), FRONT)
        .repartition(parts, "part")
        .sortWithinPartitions("part")
        .mapInArrow(_repeats(window), "doc_id long, text_no int, opening int, closing int")
        .groupBy("doc_id", "text_no")
        .agg(F.collect_list("opening").alias("openings"), F.collect_list("closing").alias("closings"))
    )


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress texts before they are shuffled; a null text becomes an empty one."""
    codec = pa.Codec("zstd", 1)
    for batch in batches:
        texts = [(x or "").encode() for x in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                batch.column(1),
                pa.array([len(t) for t in texts], pa.int64()),
                pa.array([codec.compress(t, asbytes=True) if t else b"" for t in texts], pa.binary()),
            ],
            names=["doc_id", "text_no", "size", "packed"],
        )


def _cut(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", 1)
        for batch in batches:
            out = []
            for size, packed, openings, closings in zip(*(batch.column(k).to_pylist() for k in (2, 3, 4, 5))):
                words = codec.decompress(packed, size, asbytes=True).split() if size else []
                if not openings:
                    out.append((len(words), 0, b" ".join(words).decode(), []))
                    continue
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(edges, openings, 1)
                np.add.at(edges, np.array(closings) + window, -1)
                gone = np.cumsum(edges)[:-1] > 0
                borders = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
                kept = [w for w, g in zip(words, gone.tolist()) if not g]
                out.append((len(words), int(gone.sum()), b" ".join(kept).decode(), borders.tolist()))
            columns = list(zip(*out)) or [(), (), (), ()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(columns[0], pa.int64()),
                    pa.array(columns[1], pa.int64()),
                    pa.array(columns[2], pa.string()),
                    pa.array(columns[3], pa.list_(pa.list_(pa.int64()))),
                ],
                names=["doc_id", "n_words", "n_removed", "kept_text", "passages"],
            )

    return cut


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text, passages) for every row of ``docs`` (doc_id, text, ...).

    A word is removed when some window of ``window`` words around it also
    starts earlier: in a document with a smaller doc_id, or further up in the
    same document.  All windows are judged on the input, so the earliest copy
    of a passage always stays.  ``kept_text`` joins the remaining words by one
    space; ``passages`` lists the removed stretches as [first word, end).

    Null and empty texts have no words; texts shorter than a window stay
    whole; rows without a doc_id stay whole and remove nothing elsewhere.
    Different texts under one doc_id count as documents in the order of their
    hashes.  Rows equal in id and text are one document given several times:
    each gets the same result, so none removes the text of another.
    """
    rows = _numbered(docs)
    packed = rows.mapInArrow(_packed, "doc_id long, text_no int, size long, packed binary")
    return packed.join(repeated_starts(rows, window), ["doc_id", "text_no"], "left").mapInArrow(
        _cut(window),
        "doc_id long, n_words long, n_removed long, kept_text string, passages array<array<bigint>>",
    )
