"""Groups of rows that arrive sorted, across the borders of Arrow batches, and links within them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches so that none ends inside a group; with the groups' first rows and end."""
    waiting: list[pa.RecordBatch] = []

    def ready(parts: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(parts).combine_chunks()
        new = np.zeros(table.num_rows - 1, dtype=bool)
        for key in keys:
            values = table.column(key).to_numpy()
            new |= values[1:] != values[:-1]
        return table, np.concatenate([[0], np.flatnonzero(new) + 1, [table.num_rows]])

    for batch in batches:
        if not batch.num_rows:
            continue
        end = [batch.column(k)[-1].as_py() for k in keys]
        kept = np.logical_and.reduce([batch.column(k).to_numpy() == v for k, v in zip(keys, end)])
        begin = batch.num_rows - int(kept.sum())
        if begin or (waiting and [waiting[-1].column(k)[-1].as_py() for k in keys] != end):
            parts = [*waiting, *([batch.slice(0, begin)] if begin else [])]
            yield ready(parts)
            waiting = []
        waiting.append(batch.slice(begin))
    if waiting:
        yield ready(waiting)


def spanning_links(count: int, matches: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect what all links among ``count`` members connect.

    ``matches(i, rest)`` says which of ``rest`` are linked with ``i``. Members found leave ``rest``,
    so pairs within one connected part are skipped.
    """
    rest, links = np.arange(count), []
    while len(rest) > 1:
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            i = reached.pop()
            hit = matches(i, rest)
            found = rest[hit].tolist()
            links += [(i, j) for j in found]
            reached += found
            rest = rest[~hit]
    return links
