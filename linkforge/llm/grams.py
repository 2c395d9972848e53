"""Array code for token sequences: word splitting, gram hashes and window minima.

Texts of one Arrow batch are handled together as one byte array with document
offsets, so no Python code runs per word or per character.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverse = np.ones(1, np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse modulo 2**64."""
    global _powers, _inverse
    if len(_powers) <= n:
        size = max(CHUNK_BYTES, n) + 1
        up = np.full(size, _BASE, np.uint64)
        down = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        _powers, _inverse = np.multiply.accumulate(up, out=up), np.multiply.accumulate(down, out=down)
    return _powers, _inverse


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class Sequence:
    """Tokens with prefix sums, from which any span's hash takes constant time."""

    def __init__(self, tokens: np.ndarray):
        self.size = len(tokens)
        up, self._down = powers(self.size)
        self._sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(tokens * up[: self.size], out=self._sums[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])

    def grams(self, k: int) -> np.ndarray:
        """Hashes of the k-grams at each position that has one."""
        last = max(0, self.size - k + 1)
        return mix((self._sums[k:] - self._sums[: last]) * self._down[:last]) if last else np.zeros(0, np.uint64)


def window_minima(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of each run of ``width`` neighbours, in a fixed number of passes."""
    if width == 1:
        return x
    n = len(x)
    if n < width:
        return np.zeros(0, np.uint64)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n] = x
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


@dataclass
class Texts:
    """Neighbouring documents of a batch: their bytes and each one's end."""

    first: int
    data: np.ndarray
    ends: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.concatenate([[0], self.ends[:-1]])


def texts(column: pa.Array) -> Iterator[Texts]:
    """A text column as byte arrays of about ``CHUNK_BYTES``, cut between documents.

    A document longer than that has an array of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "").cast(pa.large_binary())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(first, data[offsets[first] : offsets[last]], offsets[first + 1 : last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """Words of neighbouring documents: byte spans, hashes and each document's end in words."""

    start: np.ndarray
    end: np.ndarray
    codes: np.ndarray
    ends: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.concatenate([[0], self.ends[:-1]])


def words(t: Texts) -> Words:
    """Runs of bytes other than space and the controls 9 to 13; none crosses a document's end."""
    inside = np.zeros(len(t.data) + 1, bool)
    inside[:-1] = (t.data != 32) & ((t.data < 9) | (t.data > 13))
    before = np.zeros(len(t.data) + 1, bool)
    before[1:] = inside[:-1]
    cut = t.ends[t.ends < len(t.data)]
    opens, closes = inside & ~before, before & ~inside
    both = cut[(cut > 0)]
    both = both[inside[both] & before[both]]
    opens[both] = closes[both] = True
    start, end = np.flatnonzero(opens), np.flatnonzero(closes)
    codes = Sequence(BYTE_CODES[t.data]).spans(start, end)
    return Words(start, end, codes, np.searchsorted(start, t.ends))


def covered(size: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in any of the spans."""
    edges = np.zeros(size + 1, np.int32)
    np.add.at(edges, start, 1)
    np.add.at(edges, end, -1)
    return np.cumsum(edges[:-1]) > 0


class Places:
    """Numbers 0, 1, 2 and so on for distinct hashes, in the order in which they are added.

    Two sorted arrays take 16 bytes for each hash, a tenth of what a dict takes, since
    every Python worker keeps its tables for many batches.
    """

    def __init__(self) -> None:
        self._codes = np.zeros(0, np.uint64)
        self._places = np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self._codes)

    def find(self, codes: np.ndarray) -> np.ndarray:
        """The place of each hash, or -1."""
        if not len(self):
            return np.full(len(codes), -1)
        at = np.minimum(np.searchsorted(self._codes, codes), len(self) - 1)
        return np.where(self._codes[at] == codes, self._places[at], -1)

    def add(self, codes: np.ndarray) -> None:
        """Add hashes that are not known yet, sorted."""
        at = np.searchsorted(self._codes, codes)
        self._places = np.insert(self._places, at, np.arange(len(self), len(self) + len(codes)))
        self._codes = np.insert(self._codes, at, codes)


class WordValues:
    """Numbers for each word of many texts, worked out once per distinct word.

    ``value`` maps a word to ``width`` numbers.  Up to ``most`` words are remembered.
    """

    def __init__(self, value: Callable[[str], np.ndarray], width: int, most: int = 1 << 19):
        self._value, self._width, self._most = value, width, most
        self._forget()

    def _forget(self) -> None:
        self._known = Places()
        self._table = np.zeros((1 << 12, self._width))

    def of(self, t: Texts, w: Words) -> np.ndarray:
        codes, sample, word = np.unique(w.codes, return_index=True, return_inverse=True)
        place = self._known.find(codes)
        new = np.flatnonzero(place < 0)
        first = len(self._known)
        while first + len(new) > len(self._table):
            self._table = np.concatenate([self._table, np.zeros_like(self._table)])
        raw = t.data.tobytes()
        for i, k in enumerate(new.tolist(), first):
            at = sample[k]
            self._table[i] = self._value(raw[w.start[at] : w.end[at]].decode("utf-8", "replace"))
        self._known.add(codes[new])
        place[new] = np.arange(first, first + len(new))
        values = self._table[place][word]
        if len(self._known) > self._most:
            self._forget()
        return values
