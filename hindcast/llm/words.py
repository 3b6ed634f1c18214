"""Hashing the words of many texts at once, on the raw UTF-8 bytes of an Arrow column.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return.  All hashes are 64 bits and equal in every
process.  Texts are handled in chunks of a few megabytes, so memory stays
bounded however large a batch or a single word is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; kept for the process and doubled when too short."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(1 << max(12, int(size - 1).bit_length()), base, dtype=U)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps, dtype=U)
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def _span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of values[start:end] for every span, from one running sum."""
    inverse = pow(base, -1, 1 << 64)
    total = np.zeros(len(values) + 1, dtype=U)
    np.cumsum(values * _power_table(base, len(values) + 1)[: len(values)], dtype=U, out=total[1:])
    return mix((total[end] - total[start]) * _power_table(inverse, len(values) + 1)[start] + (end - start).astype(U))


def window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` word codes."""
    begin = np.arange(max(0, len(codes) - width + 1))
    return _span_hashes(codes, begin, begin + width, _WORD_BASE)


@dataclass
class Chunk:
    """Words of texts ``first`` to ``first + len(bounds) - 1`` of a column.

    Text ``i`` of the chunk holds words ``bounds[i]`` to ``bounds[i + 1]``;
    word ``k`` is ``data[start[k]:end[k]]`` and hashes to ``codes[k]``.
    """

    first: int
    bounds: np.ndarray
    codes: np.ndarray
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``width`` words, and which of them lie within one text."""
        n = len(self.codes) - width + 1
        if n <= 0:
            return np.zeros(0, dtype=U), np.zeros(0, dtype=bool)
        begin = np.arange(n)
        text_end = np.repeat(self.bounds[1:], np.diff(self.bounds))[:n]
        return _span_hashes(self.codes, begin, begin + width, _WORD_BASE), begin + width <= text_end

    def spans(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the word runs ``begin`` to ``end``; equal words give equal hashes, also in ``windows``."""
        return _span_hashes(self.codes, begin, end, _WORD_BASE)

    def whole(self, i: int) -> int:
        """Hash of the whole word sequence of text ``i``."""
        a, b = int(self.bounds[i]), int(self.bounds[i + 1])
        return int(_span_hashes(self.codes[a:b], np.array([0]), np.array([b - a]), _WORD_BASE)[0])


def _space_table() -> np.ndarray:
    space = np.zeros(256, dtype=bool)
    space[[0x20, *range(0x09, 0x0E)]] = True
    return space


_SPACE = _space_table()


def _letter_table(lower: bool) -> np.ndarray:
    byte = np.arange(256)
    if lower:
        byte = np.where((byte >= 65) & (byte <= 90), byte + 32, byte)
    return mix(byte.astype(U) + U(0x632BE59BD9B4E019))


_LETTERS = {lower: _letter_table(lower) for lower in (False, True)}


def chunks(texts: pa.Array, lower: bool = False) -> Iterator[Chunk]:
    """Cut a string column into chunks of whole texts and hash their words; null texts have none.

    ``lower`` treats A-Z as a-z and leaves every other character as it is.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + CHUNK_BYTES, side="right")) - 1)
        last = min(last, len(texts))
        piece = data[ends[first] : ends[last]]
        borders = ends[first : last + 1] - ends[first]
        inside = ~_SPACE[piece]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        inner = borders[(borders > 0) & (borders < len(piece))]
        opens[inner] = inside[inner]
        closes[inner - 1] = inside[inner - 1]
        start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        codes = _span_hashes(_LETTERS[lower][piece], start, end, _BASE)
        yield Chunk(first, np.searchsorted(start, borders), codes, piece, start, end)
        first = last


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Join rows of a sorted stream that agree in ``keys`` into one table each."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows, dtype=bool)
        for c in columns:
            change[1:] |= c[1:] != c[:-1]
        change[0] = last is not None and last != tuple(c[0] for c in columns)
        cuts = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if a in cuts[1:-1] and held:
                yield pa.Table.from_batches(held)
                held = []
            if b > a:
                held.append(batch.slice(a, b - a))
        last = tuple(c[-1] for c in columns)
    if held:
        yield pa.Table.from_batches(held)
