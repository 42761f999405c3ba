"""Removal of passages that already stand earlier in the corpus, whole corpus against itself.

A byte goes when it lies in a string of ``length`` bytes that also starts earlier: in a document with
a smaller id, or earlier in the same one. Three steps find these strings without comparing
documents pairwise or holding the corpus in one place:

1. Every window of ``length`` bytes picks an anchor, its 32-byte substring with the smallest hash.
   Equal windows pick equal anchors, so the windows around one anchor (its context) only need
   comparing with contexts of the same anchor. Contexts that are identical as a whole count as one.
2. The differing contexts of an anchor go to one task, which builds the suffix order and the
   Burrows-Wheeler transform of a few megabytes of them and expands common prefixes level by level
   up to ``length``.
3. The spans found are merged per document and cut out.

An anchor with more contexts than one task should hold has its windows compared by their 128-bit
digests in a distributed grouping instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmeter.llm import tables
from tripmeter.llm.suffix_order import repeats
from tripmeter.llm.text_arrays import mixed, slices, text_bytes

ANCHOR = 32
BATCH_BYTES = 1 << 20
MOST_CONTEXTS = 50_000

_BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64))
_POSITION_BITS = np.uint64(24)
_CONTEXTS = "anchor long, context long, doc_id long, row long, first int, windows int"
_SPANS = "doc_id long, row long, start int, end int"


def _substring_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``ANCHOR`` bytes from each position, built by doubling."""
    hashes, width = _BYTE_CODES[data], 1
    while width < ANCHOR:
        factor = np.uint64(0x9E3779B97F4A7C15 + 2 * width)
        hashes, width = hashes[:-width] * factor + hashes[width:], 2 * width
    return mixed(hashes)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    return np.minimum(values[: len(values) - width + reach], values[width - reach :])


def _anchored_contexts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in _CONTEXTS.split(", ")]
    for batch in slices(batches, "text"):
        data, offsets = text_bytes(batch.column("text"))
        sizes = np.diff(offsets)
        if not (sizes >= length).any():
            continue
        document = np.repeat(np.arange(len(sizes)), np.maximum(sizes - length + 1, 0))
        hashes = _substring_hashes(data)
        # The position in the low bits lets the leftmost of equal substrings win.
        for low in range(0, len(hashes), 1 << 23):
            high = min(len(hashes), low + (1 << 23) + length)
            window_count = high - low - (length - ANCHOR)
            if window_count <= 0:
                continue
            part = hashes[low:high] >> _POSITION_BITS << _POSITION_BITS
            least = _sliding_least(part | np.arange(high - low, dtype=np.uint64), length - ANCHOR + 1)
            least = least[: 1 << 23]
            counts = np.maximum(sizes - length + 1, 0)
            starts = np.arange(counts.sum()) + np.repeat(offsets[:-1] - np.cumsum(counts) + counts, counts)
            inside = (starts >= low) & (starts < low + len(least))
            window, owner = starts[inside], document[inside]
            if not len(window):
                continue
            chosen = least[window - low]
            new = np.flatnonzero(
                np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (owner[1:] != owner[:-1])])
            )
            first, last = window[new], window[np.append(new[1:], len(window)) - 1]
            anchor = low + (chosen[new] & np.uint64((1 << 24) - 1)).astype(np.int64)
            end = last + length
            context = mixed(((end - first) << 32 | (anchor - first)).astype(np.uint64))
            for step in range(0, 2 * length - ANCHOR, ANCHOR):
                context = mixed(context ^ hashes[np.minimum(first + step, end - ANCHOR)])
            ids, rows = (batch.column(c).to_numpy(zero_copy_only=False)[owner[new]] for c in ("doc_id", "row"))
            columns = [
                hashes[anchor].view(np.int64),
                context.view(np.int64),
                ids,
                rows,
                (first - offsets[owner[new]]).astype(np.int32),
                (last - first + 1).astype(np.int32),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def _screened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From contexts sorted by anchor, context and place: later copies, and first copies to compare.

    ``copy`` marks a context that stands earlier as a whole. Of the others, only those whose anchor
    has a second context can repeat something; the rest is left out. One row is carried over
    between batches, so a frequent anchor needs no more memory than a rare one.
    """
    held, met = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if held is not None:
            rows = [np.concatenate([a, b]) for a, b in zip(held, rows)]
        anchor, context, doc_id, row, first, _ = rows
        new = np.ones(len(anchor), dtype=bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (context[1:] != context[:-1])
        heads = np.flatnonzero(new)
        head = heads[np.cumsum(new) - 1]
        copy = ~new & ((doc_id != doc_id[head]) | (row != row[head]) | (first != first[head]))
        shared = np.zeros(len(heads), dtype=bool)
        shared[0] = met
        together = anchor[heads[1:]] == anchor[heads[:-1]]
        shared[1:] |= together
        shared[:-1] |= together
        held, met = [c[heads[-1:]] for c in rows], bool(shared[-1])
        compare = heads[:-1][shared[:-1]]
        chosen = np.concatenate([np.flatnonzero(copy), compare])
        flags = np.arange(len(chosen)) < len(chosen) - len(compare)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c[chosen]) for c in rows] + [pa.array(flags)], [*batch.schema.names, "copy"]
        )
    if held is not None and met:
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in held] + [pa.array([False])], [*batch.schema.names, "copy"]
        )


def _compared(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Spans that repeat within whole anchors, a few megabytes of contexts at a time."""
    waiting: list[pa.RecordBatch] = []
    size = 0

    def spans() -> pa.RecordBatch:
        table = pa.Table.from_batches(waiting).combine_chunks()
        place = [table.column(x).to_numpy() for x in ("anchor", "doc_id", "row", "first")]
        again = np.logical_and.reduce([x[1:] == x[:-1] for x in place])
        table = table.filter(pa.array(np.concatenate([[True], ~again]))).combine_chunks()
        data, offsets = text_bytes(table.column("piece").combine_chunks())
        found = repeats(data, offsets[1:], length)
        owner = np.searchsorted(offsets, found, side="right") - 1
        new = np.ones(len(found), dtype=bool)
        new[1:] = (found[1:] != found[:-1] + 1) | (owner[1:] != owner[:-1])
        new = np.flatnonzero(new)
        owner, start = owner[new], found[new]
        end = found[np.append(new[1:], len(found)) - 1] + length if len(found) else found
        shift = table.column("first").to_numpy()[owner] - offsets[owner]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(table.column("doc_id").to_numpy()[owner]),
                pa.array(table.column("row").to_numpy()[owner]),
                pa.array((start + shift).astype(np.int32)),
                pa.array((end + shift).astype(np.int32)),
            ],
            ["doc_id", "row", "start", "end"],
        )

    for batch in batches:
        if not batch.num_rows:
            continue
        if size > BATCH_BYTES:
            anchor, last = batch.column("anchor").to_numpy(), waiting[-1].column("anchor")[-1].as_py()
            kept = int(np.argmax(anchor != last)) if (anchor != last).any() else batch.num_rows
            waiting.append(batch.slice(0, kept))
            batch = batch.slice(kept)
            if batch.num_rows:
                yield spans()
                waiting, size = [], 0
        if batch.num_rows:
            waiting.append(batch)
        size += batch.nbytes
    if waiting:
        yield spans()


def _repeated_windows(contexts: DataFrame, length: int) -> DataFrame:
    """Spans of repeated windows by grouping window digests, for anchors too frequent for one task."""
    offset = F.explode(F.sequence(F.lit(0), F.col("windows") - 1))
    windows = contexts.withColumn("offset", offset).select(
        "doc_id",
        "row",
        (F.col("first") + F.col("offset")).alias("start"),
        F.md5(F.substring("piece", F.col("offset") + 1, F.lit(length))).alias("digest"),
    )
    earliest = windows.groupBy("digest").agg(F.min(F.struct("doc_id", "row", "start")).alias("earliest"))
    later = windows.join(earliest, "digest").where(F.struct("doc_id", "row", "start") != F.col("earliest"))
    return later.select("doc_id", "row", "start", (F.col("start") + length).alias("end"))


def repeated_spans(
    texts: DataFrame, length: int = 100, most_contexts: int = MOST_CONTEXTS
) -> DataFrame:
    """Per document with repeats: ``doc_id``, ``row`` and ``spans``, its byte ranges that repeat earlier text.

    ``texts`` are as ``tables.told_apart`` returns them. Ranges may overlap. Null, empty and short
    texts have none. A row that repeats both id and text
    of another counts as the same document, so neither loses text to the other. ``length`` must be
    at least 64.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be at least {2 * ANCHOR}")
    contexts = texts.mapInArrow(partial(_anchored_contexts, length=length), _CONTEXTS)
    screened = tables.stored(
        contexts.repartition("anchor")
        .sortWithinPartitions("anchor", "context", "doc_id", "row", "first")
        .mapInArrow(_screened, f"{_CONTEXTS}, copy boolean"),
        "contexts",
    )
    copies = screened.where("copy").select(
        "doc_id",
        "row",
        F.col("first").alias("start"),
        (F.col("first") + F.col("windows") + length - 1).alias("end"),
    )
    compare = screened.where("not copy")
    frequent = compare.groupBy("anchor").count().where(F.col("count") > most_contexts)
    frequent = frequent.select("anchor", F.lit(True).alias("frequent"))
    places = (
        compare.join(frequent, "anchor", "left")
        .groupBy("doc_id", "row")
        .agg(F.collect_set(F.struct("anchor", "first", "windows", "frequent")).alias("places"))
    )
    pieces = tables.stored(
        places.join(texts, ["doc_id", "row"])
        .withColumn("data", F.col("text").cast("binary"))
        .select(
            "doc_id",
            "row",
            F.explode(
                F.transform(
                    "places",
                    lambda p: p.withField(
                        "piece", F.substring(F.col("data"), p["first"] + 1, p["windows"] + length - 1)
                    ),
                )
            ).alias("p"),
        )
        .select("doc_id", "row", "p.*"),
        "pieces",
    )
    matched = (
        pieces.where("frequent is null")
        .select("anchor", "doc_id", "row", "first", "piece")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id", "row", "first")
        .mapInArrow(partial(_compared, length=length), _SPANS)
    )
    windows = _repeated_windows(pieces.where("frequent"), length)
    spans = copies.unionByName(matched).unionByName(windows)
    return spans.groupBy("doc_id", "row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        data, offsets = text_bytes(batch.column("text"))
        kept, counts = [], []
        for i, spans in enumerate(batch.column("spans")):
            text = data[offsets[i] : offsets[i + 1]]
            if spans.values is None or not len(spans.values):
                kept.append(text.tobytes())
                counts.append(0)
                continue
            start = spans.values.field("start").to_numpy()
            end = spans.values.field("end").to_numpy()
            depth = np.bincount(start, minlength=len(text) + 1) - np.bincount(end, minlength=len(text) + 1)
            gone = np.cumsum(depth)[:-1] > 0
            kept.append(text[~gone].tobytes())
            counts.append(int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1])))
        columns = [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(counts, pa.int64())]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_spans", "kept"]
        )


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Every document without its repeated passages: ``doc_id``, ``n_bytes``, ``n_spans``, ``kept``.

    ``kept`` is binary: a cut may fall inside a character. ``n_bytes`` is the size before, and
    ``n_spans`` counts the ranges removed, merged where they overlap or touch.
    """
    texts = tables.told_apart(docs)
    spans = repeated_spans(texts, length)
    kept = texts.join(spans, ["doc_id", "row"], "left").select("doc_id", "text", "spans")
    kept = kept.mapInArrow(_cut, "doc_id long, n_bytes long, n_spans long, kept binary")
    return kept.withColumn("doc_id", tables.original_id())
