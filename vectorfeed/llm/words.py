"""Words of many texts at once, as NumPy arrays over an Arrow column's bytes.

A word is a longest run of bytes other than space and the control
characters 9 to 13, so it is the same word in UTF-8 and in code points.
Every word gets a 64-bit hash, and runs of words get a hash of their own;
no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text handled at a time: the arrays over them take about 60 times as much.
BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)
_LETTER = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < size:
        for at, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size + size // 2, base, np.uint64)
            steps[0] = 1
            _powers[at] = np.cumprod(steps)
    return _powers[0][:size], _powers[1][:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    out = values ^ (values >> np.uint64(32))
    out *= _STEP
    out ^= out >> np.uint64(29)
    out *= _BASE
    out ^= out >> np.uint64(32)
    return out


def byte_runs(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` bytes."""
    n = len(data) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    power, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTER[data] * power[:-1], out=total[1:])
    value = (total[size:] - total[:n]) * inverse[:n]
    value ^= value >> np.uint64(32)
    value *= _STEP
    return value


@dataclass
class Words:
    """Words of ``n_docs`` texts in order: the text's row, the byte range in ``data``, the hash."""

    data: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    n_docs: int

    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.bincount(self.doc, minlength=self.n_docs)

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Every run of ``size`` words inside one text: index of its first word, its hash."""
        n = len(self.hash) - size + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        value = np.zeros(n, np.uint64)
        for at in range(size):
            value *= _STEP
            value += self.hash[at : at + n]
        first = np.flatnonzero(self.doc[:n] == self.doc[size - 1 :])
        return first, mix(value[first])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, one text after the other, and where each begins and ends."""
    if pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(batch: pa.RecordBatch, column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``size`` bytes of text each, one row at least."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split every text into words; ``lower`` turns A to Z into a to z first.  Null has none."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    n = len(data)
    inside = np.zeros(n + 2, bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    power, inverse = _power_tables(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_LETTER[data] * power[:n], out=total[1:])
    value = (total[end] - total[start]) * inverse[start]
    doc = np.searchsorted(offsets, start, "right") - 1
    return Words(data, doc, start, end, mix(value), len(texts))
