"""Terms of many texts at once, as NumPy arrays over an Arrow column's bytes.

A term is a longest run of ASCII letters, digits and characters beyond ASCII,
with A to Z as a to z.  The terms of a block of texts lie one after another,
each followed by one space, so a run of terms of one text is a slice too.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from vectorfeed.llm.words import text_bytes

_INSIDE = np.zeros(256, bool)
for _first, _last in ((b"0", b"9"), (b"A", b"Z"), (b"a", b"z"), (b"\x80", b"\xff")):
    _INSIDE[_first[0] : _last[0] + 1] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_GAP = ord(" ")


@dataclass
class Terms:
    """Terms of ``n_docs`` texts in order: the text's row and the byte range in ``data``."""

    data: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    n_docs: int

    def counts(self) -> np.ndarray:
        """Terms of each text, repeats included."""
        return np.bincount(self.doc, minlength=self.n_docs)

    def array(self) -> pa.Array:
        """The terms as an Arrow column of bytes."""
        letters = np.ones(len(self.data), bool)
        letters[self.end] = False
        offsets = np.append(self.start, len(self.data)) - np.arange(len(self.start) + 1)
        buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(self.data[letters])]
        return pa.Array.from_buffers(pa.binary(), len(self.start), buffers)


def split_terms(texts: pa.Array) -> Terms:
    """Split every text into terms.  Null has none."""
    raw, offsets = text_bytes(texts)
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = _INSIDE[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[offsets] = True
    first = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    last = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    end = np.cumsum(last - first + 1) - 1
    start = end - (last - first)
    data = np.full(end[-1] + 1 if len(end) else 0, _GAP, np.uint8)
    letters = np.ones(len(data), bool)
    letters[end] = False
    data[letters] = _LOWER[raw[inside[1:-1]]]
    return Terms(data, np.searchsorted(offsets, first, "right") - 1, start, end, len(texts))
