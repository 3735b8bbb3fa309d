"""Words, word hashes and word shingles of a whole Arrow column of texts, computed with array operations.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return;
A-Z count as a-z.  Texts are UTF-8, so working on bytes never splits a character.  Columns are cut into
slices of bounded size; only a single text longer than a slice makes a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_of(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n; the table is kept for the next slice unless it is very long."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if len(table) <= 4 * SLICE_BYTES:
            _powers[base] = table
    return table[:n]


@dataclass
class Words:
    """The words of consecutive texts: byte ranges in ``data`` and, per text, the range of its words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # text t has the words first[t] to first[t + 1] - 1
    offsets: np.ndarray  # and the bytes offsets[t] to offsets[t + 1] - 1

    def hashes(self, width: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``width`` bytes."""
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * _powers_of(_BASE, len(self.data)), out=sums[1:])
        ends = self.ends if width is None else np.minimum(self.ends, self.starts + width)
        return mix((sums[ends] - sums[self.starts]) * _powers_of(_INVERSE, len(self.data) + 1)[self.starts])

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def slices(column: pa.Array, lower: bool = True, limit: int = SLICE_BYTES, breaks: np.ndarray = _SPACE) -> Iterator[tuple[int, int, Words]]:
    """Cuts a column of texts (null counts as empty) into ``(from row, to row, words)`` of up to ``limit`` bytes.

    ``breaks`` marks the 256 byte values that stand between words.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, ends, data = column.buffers()
    bounds = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        to = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        part = data[bounds[row]:bounds[to]]
        yield row, to, _split(_LOWER[part] if lower else part, bounds[row:to + 1] - bounds[row], breaks)
        row = to


def _split(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray) -> Words:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~breaks[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True  # a text's end is also a word's end
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), offsets)


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words gives one shingle, the whole sequence; a text without words gives none.
    """
    hashes, first = words.hashes(), words.first
    weights = [np.uint64(pow(_BASE, 3 * k + 1, 1 << 64)) for k in range(size)]
    whole = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k, weight in enumerate(weights):
        whole += hashes[k:k + len(whole)] * weight
    whole = mix(whole)
    for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - start >= size:
            yield np.unique(whole[start:end - size + 1])
        elif end > start:
            few = hashes[start:end] * np.array(weights[:end - start])
            yield mix(few.sum(keepdims=True) + np.uint64(end - start))
        else:
            yield hashes[:0]
