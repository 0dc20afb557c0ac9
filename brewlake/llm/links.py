"""Helpers for comparing rows group by group inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def sorted_groups(batches: Iterable[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """Split batches that are sorted by ``keys`` (integer columns without nulls) into one table per key."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy() for k in keys]
        new = np.zeros(batch.num_rows, bool)
        for c in columns:
            new[1:] |= c[1:] != c[:-1]
        new[0] = last is None or last != tuple(c[0] for c in columns)
        cuts = np.append(np.flatnonzero(new), batch.num_rows)
        if held and cuts[0]:
            held.append(batch.slice(0, cuts[0]))
        for a, b in zip(cuts[:-1], cuts[1:]):
            if held:
                yield pa.Table.from_batches(held)
            held = [batch.slice(a, b - a)]
        last = tuple(c[-1] for c in columns)
    if held:
        yield pa.Table.from_batches(held)


class Forest:
    """Connected groups among ``size`` numbered rows, each named by its smallest row."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.root[a], self.root[b]
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (above := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = above

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """One edge for each row that is not the smallest of its group: enough to keep every group together."""
        rows = np.flatnonzero(self.root != np.arange(len(self.root)))
        return rows, self.root[rows]
