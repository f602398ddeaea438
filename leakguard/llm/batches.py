"""Helpers for Arrow batches inside tasks: texts in, columns of token ids out, and a bounded cache."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa


def texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each value; a null gives no bytes."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def id_lists(parts: list[bytes]) -> pa.Array:
    """A list<int32> array from little-endian 32-bit ids, one bytes value for each row."""
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(p) // 4 for p in parts], out=offsets[1:])
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(parts), np.int32))


def ragged(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``counts[i]`` repeats of each i: the i of each repeat, and its number from 0 within i."""
    owner = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    return owner, np.arange(len(owner)) - first[owner]


class RecentCache(dict):
    """Computed values by key; keeps those asked for lately, ``2 * size`` at most."""

    def __init__(self, compute: Callable, size: int):
        super().__init__()
        self.compute, self.size, self.older = compute, size, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
