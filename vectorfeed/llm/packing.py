"""Many small values as a few binary records, for shuffles between NumPy steps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Shards for each split of the input, so that a shard's arrays stay small beside an executor's memory.
SHARDS_PER_SPLIT = 3


def pack(shard: np.ndarray, shards: int, columns: dict[str, np.ndarray]) -> Iterator[dict]:
    """The rows of each shard as one record of binary columns."""
    order = np.argsort(shard, kind="stable")
    cut = np.searchsorted(shard[order], np.arange(shards + 1))
    for at in np.flatnonzero(np.diff(cut)):
        rows = order[cut[at] : cut[at + 1]]
        yield {"shard": int(at)} | {name: column[rows].tobytes() for name, column in columns.items()}


def unpack(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table.column(name)])


def starts(*sorted_columns: np.ndarray) -> np.ndarray:
    """Where a new value begins in columns sorted together."""
    new = np.ones(len(sorted_columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in sorted_columns])
    return np.flatnonzero(new)
