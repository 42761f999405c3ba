"""Texts of Arrow batches as numpy byte arrays, and hashes of their words.

Jobs that look at every byte or word work on whole slices of a batch at once; no Python object is
made per word. A null text counts as empty everywhere.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

_WORD_GAPS = [0x20, *range(0x09, 0x0E)]
IN_WORD = np.ones(256, dtype=bool)
IN_WORD[_WORD_GAPS] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)


def slices(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts hold about ``limit`` bytes, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(False)
        run = np.cumsum(sizes.astype(np.int64)) // limit
        cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
        for first, last in zip(cuts, cuts[1:]):
            if last > first:
                yield batch.slice(first, last - first)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the n + 1 offsets of the texts in them."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """At each byte, the eight bytes that start there as one little-endian number; zeros follow."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    return np.ndarray((len(data) + 1,), "<u8", padded, 0, (1,))


def word_bounds(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = IN_WORD
) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word, a longest run of word bytes within one text."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = in_word[data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    filled = offsets[:-1][np.diff(offsets) > 0]
    before[filled] = False
    after[filled[1:] - 1] = False
    return np.flatnonzero(inside[1:-1] & ~before), np.flatnonzero(inside[1:-1] & ~after) + 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every word."""
    eight, lengths = eight_bytes(data), ends - starts
    hashes = mixed(lengths.astype(np.uint64))
    rest, at = slice(None), 0
    while len(begin := starts[rest]):
        piece = eight[begin + at] & _LOW_BYTES[np.minimum(lengths[rest] - at, 8)]
        hashes[rest] = mixed(hashes[rest] ^ piece)
        at += 8
        rest = np.flatnonzero(lengths > at) if isinstance(rest, slice) else rest[lengths[rest] > at]
    return hashes
