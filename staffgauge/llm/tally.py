"""Summing counts by key inside a task, before Spark sums them over all tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Distinct keys that a task gathers before it passes them on.
GATHERED = 1_000_000


class Tally:
    """Sums counts by key."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        if not len(keys):
            return
        self.parts.append((keys, counts))
        self.size += len(keys)
        if self.size > 2 * GATHERED:
            self.merge()

    def merge(self) -> None:
        keys, counts = (np.concatenate(x) for x in zip(*self.parts, strict=True))
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        self.parts = [(keys[first], np.add.reduceat(counts, first))]
        self.size = len(first)

    def batches(self, kind: int) -> Iterator[pa.RecordBatch]:
        if self.parts:
            self.merge()
            keys, counts = self.parts[0]
            for a in range(0, len(keys), 100_000):
                key, n = keys[a : a + 100_000].view(np.int64), counts[a : a + 100_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(key), kind, np.int32)), pa.array(key), pa.array(n)],
                    ["kind", "key", "n"],
                )
        self.parts, self.size = [], 0
