"""Repeated strings of a byte text, found on its Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np

from tripmeter.llm.text_arrays import eight_bytes


def suffix_order(text: np.ndarray, length: int) -> np.ndarray:
    """Starts of all suffixes, sorted by their first ``length`` bytes at least."""
    n = len(text)
    key, known = eight_bytes(text)[:n].byteswap(), 8
    while True:
        order = np.argsort(key)
        sorted_key = key[order]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.cumsum(np.concatenate([[True], sorted_key[1:] != sorted_key[:-1]]))
        if known >= length or rank[order[-1]] == n:
            return order
        after = np.zeros(n, dtype=np.int64)
        after[:-known] = rank[known:]
        key, known = rank * (n + 1) + after, 2 * known


def common_prefix_cuts(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Where sorted suffixes stop sharing ``length`` bytes: true at each row that begins a new run.

    Starts from the interval of the empty string and extends every interval to the left by each
    byte that precedes its rows, level by level. The end of an interval reached at level k has a
    common prefix of k bytes with the next row; an end known from an earlier level isn't followed
    again. Levels stop at ``length``: what has no mark by then shares at least that much. Zero
    bytes separate strings and are never extended.
    """
    n = len(text)
    before = text[order - 1]
    by_byte = np.argsort(before, kind="stable")
    target = np.empty(n, dtype=np.int64)
    target[by_byte] = np.arange(n)
    same = before[by_byte[1:]] == before[by_byte[:-1]]
    following, preceding = np.full(n, n), np.full(n, -1)
    following[by_byte[:-1][same]] = by_byte[1:][same]
    preceding[by_byte[1:][same]] = by_byte[:-1][same]
    cut = np.zeros(n + 1, dtype=bool)
    cut[[0, n]] = True
    lows, highs = np.array([0]), np.array([n])
    for _ in range(length):
        sizes = highs - lows
        rows = np.repeat(lows - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        usable = before[rows] != 0
        last = usable & (following[rows] >= np.repeat(highs, sizes))
        first = usable & (preceding[rows] < np.repeat(lows, sizes))
        lows, highs = np.sort(target[rows[first]]), np.sort(target[rows[last]]) + 1
        fresh = ~cut[highs]
        cut[highs] = True
        lows, highs = lows[fresh], highs[fresh]
        if not len(lows):
            break
    return cut[:-1]


def repeats(strings: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Starts in ``strings`` of each ``length``-byte string that also starts earlier in it.

    ``strings`` holds byte strings end to end and ``ends`` their ends; no match crosses an end.
    The strings are UTF-8, in which the byte 255 never occurs; so all bytes can move up by one and
    leave zero for the separators.
    """
    sizes = np.diff(ends, prepend=0)
    shift = np.repeat(np.arange(len(ends)), sizes)
    text = np.zeros(len(strings) + len(ends), dtype=np.uint8)
    text[np.arange(len(strings)) + shift] = strings + np.uint8(1)
    order = suffix_order(text, length)
    run = np.cumsum(common_prefix_cuts(text, order, length))
    text_ends = ends + np.arange(len(ends))
    left = text_ends[np.searchsorted(text_ends, order, side="left").clip(max=len(ends) - 1)] - order
    whole = left >= length
    order, run = order[whole], run[whole]
    if not len(order):
        return order
    starts = np.flatnonzero(np.concatenate([[True], run[1:] != run[:-1]]))
    first = np.repeat(np.minimum.reduceat(order, starts), np.diff(starts, append=len(order)))
    found = np.sort(order[order != first])
    return found - np.searchsorted(text_ends, found, side="left")
