"""Elias-Fano coding of sorted whole numbers, searched without decoding them."""

from __future__ import annotations

import numpy as np


class SortedNumbers:
    """A strictly rising sequence of unsigned 64-bit numbers below ``bound`` in compact levels.

    The low bits of each number are stored as they are; the high bits are one
    bit vector in which every number is a 1 and every step of the high part a
    0.  ``arrays`` holds the levels, which may be memory-mapped.
    """

    def __init__(self, arrays: dict[str, np.ndarray], shift: int):
        self.arrays, self.shift = arrays, shift

    @classmethod
    def of(cls, values: np.ndarray, bound: int) -> SortedNumbers:
        n = len(values)
        shift = max(0, (max(bound, 1) // max(n, 1)).bit_length() - 1)
        high = (values >> np.uint64(shift)).astype(np.int64)
        size = n + (bound >> shift) + 2
        bits = np.zeros(-(-size // 64) * 64, np.uint8)
        bits[high + np.arange(n)] = 1
        steps = 64 - bits.reshape(-1, 64).sum(1, dtype=np.int64)
        kind = next(k for k, most in ((np.uint8, 8), (np.uint16, 16), (np.uint32, 32), (np.uint64, 64)) if shift <= most)
        arrays = {
            "low": (values & np.uint64((1 << shift) - 1)).astype(kind),
            "high": np.packbits(bits, bitorder="little").reshape(-1, 8),
            "steps": np.concatenate([[0], np.cumsum(steps)]).astype(np.int64),
        }
        return cls(arrays, shift)

    def _after_step(self, step: np.ndarray) -> np.ndarray:
        """How many numbers come before the ``step``-th 0 of the high bits."""
        word = np.searchsorted(self.arrays["steps"], step, "right") - 1
        zeros = 1 - np.unpackbits(self.arrays["high"][word], axis=1, bitorder="little")
        within = (np.cumsum(zeros, axis=1, dtype=np.uint8) <= (step - self.arrays["steps"][word])[:, None]).sum(1)
        return word * 64 + within - step

    def find(self, wanted: np.ndarray, chunk: int = 1 << 16) -> np.ndarray:
        """The place of each wanted number, or -1; all must lie below the bound."""
        out = np.full(len(wanted), -1, np.int64)
        low_levels = self.arrays["low"]
        for begin in range(0, len(wanted) if len(low_levels) else 0, chunk):
            part = wanted[begin : begin + chunk]
            high = (part >> np.uint64(self.shift)).astype(np.int64)
            low = part & np.uint64((1 << self.shift) - 1)
            at = np.where(high > 0, self._after_step(np.maximum(high - 1, 0)), 0)
            end = self._after_step(high)
            rows = np.arange(len(part))
            while len(rows := rows[at[rows] < end[rows]]):
                hit = low_levels[at[rows]] == low[rows]
                out[begin + rows[hit]] = at[rows[hit]]
                rows = rows[~hit]
                at[rows] += 1
        return out
