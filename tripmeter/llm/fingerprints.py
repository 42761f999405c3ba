"""Document fingerprints that stay alike when a text is edited in places.

Anchors are closed syncmers: substrings of 16 bytes whose smallest inner 6-byte string lies at their
start or end. Whether a substring is one depends on nothing around it, so an edit only changes the
anchors that it touches. A fingerprint keeps the 64 smallest anchor hashes; the share of them that
two texts have in common estimates how much of their anchors they share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmeter.llm import tables
from tripmeter.llm.text_arrays import mixed, slices

SYNCMER = 16
INNER = 6
KEPT = 64

_CODES = mixed(np.arange(1, 257, dtype=np.uint64))


def syncmers(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of a text's anchors.

    The text is preceded by zero bytes, so that short texts have anchors too; positions up there are
    negative.
    """
    data = np.frombuffer(b"\0" * (SYNCMER - 1) + text, dtype=np.uint8)
    if not text:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    by_width, width = {1: _CODES[data]}, 1
    while width < SYNCMER:
        half = by_width[width]
        by_width[2 * width] = half[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + half[width:]
        width *= 2
    inner = by_width[4][:-2] * np.uint64(0xD6E8FEB86659FD93) + by_width[2][4:]
    inner ^= inner >> np.uint64(29)
    inner *= np.uint64(0xC4CEB9FE1A85EC53)
    reach = SYNCMER - INNER  # a substring holds reach + 1 inner strings
    two = np.minimum(inner[:-1], inner[1:])
    four = np.minimum(two[:-2], two[2:])
    eight = np.minimum(four[:-4], four[4:])
    least = np.minimum(eight[: len(inner) - reach], eight[reach - 7 :])
    at = np.flatnonzero((inner[: len(least)] == least) | (inner[reach:] == least))
    return at - (SYNCMER - 1), mixed(by_width[SYNCMER][at])


def sketch(text: bytes) -> np.ndarray:
    """The smallest distinct anchor hashes, sorted."""
    hashes = (syncmers(text)[1] >> np.uint64(32)).astype(np.uint32)
    if len(hashes) > 8 * KEPT:
        hashes = hashes[hashes <= np.partition(hashes, 8 * KEPT - 1)[8 * KEPT - 1]]
        if len(np.unique(hashes)) < KEPT:  # few distinct anchors, often repeated
            hashes = (syncmers(text)[1] >> np.uint64(32)).astype(np.uint32)
    return np.unique(hashes)[:KEPT]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of anchors in common, 0 to 1; two empty texts are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both = np.sort(np.concatenate([a, b]))
    twice = both[1:] == both[:-1]
    distinct = np.concatenate([[True], ~twice])
    last = np.cumsum(distinct)
    total = min(KEPT, int(last[-1]))
    return float(np.count_nonzero(twice & (last[1:] <= total)) / total)


def as_text(kept: np.ndarray) -> str:
    return kept.astype(">u4").tobytes().hex()


_NAMES = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
_SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the one after it in its range; guests only serve as the one after."""
    before = None
    for batch in slices(batches, "text"):
        rows = []
        columns = (batch.column(c).to_pylist() for c in ("range", "guest", "doc_id", "text"))
        for at, guest, doc_id, text in zip(*columns):
            own = sketch(text.encode())
            if before is not None and before[0] == at:
                _, last_id, last, kept = before
                half = len(last) // 2
                edited = (last[: len(last) - half] + text[:half]).encode()
                changed = sketch(edited)
                rows.append(
                    (last_id, len(last), hashlib.sha256(edited).hexdigest(), as_text(kept), as_text(changed))
                    + (likeness(kept, changed), likeness(kept, own))
                )
            before = None if guest else (at, doc_id, text, own)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], _NAMES)


def with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited one, with their likeness.

    The edited text has its last half (rounded down) replaced by as much of the next document's
    start, in descending order of ``doc_id``; the last document is followed by the first. Returns
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and the
    likeness of the text to the edited one (``near_edited``) and to the next (``near_next``). Null
    counts as empty; an empty text has an empty fingerprint. Rows with equal ids follow each other.

    Ids are cut into ranges, each sorted in one task that holds two texts at a time. The first
    document of a range also goes, as a guest, to the range that it follows.
    """
    spark = docs.sparkSession
    texts = tables.identified(docs).withColumn("text", F.coalesce("text", F.lit("")))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    cuts = sorted(set(texts.agg(F.percentile_approx("doc_id", shares, 10_000)).first()[0] or []))
    own = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]).cast("array<long>"), lambda c: c < F.col("doc_id")))
    ranged = texts.withColumn("range", own)
    firsts = [tuple(r) for r in ranged.groupBy("range").agg(F.max("doc_id")).orderBy(F.desc("range")).collect()]
    hosts = [F.struct(F.lit(first).cast("long").alias("first"), F.lit(firsts[i - 1][0]).alias("host")) for i, (_, first) in enumerate(firsts)]
    host = F.array().cast("array<struct<first:long,host:int>>") if not hosts else F.array(*hosts)
    places = F.concat(
        F.array(F.struct(F.col("range").alias("range"), F.lit(False).alias("guest"))),
        F.transform(
            F.filter(host, lambda h: h["first"] == F.col("doc_id")),
            lambda h: F.struct(h["host"].alias("range"), F.lit(True).alias("guest")),
        ),
    )
    dealt = texts.withColumn("range", own).select(F.explode(places).alias("place"), "doc_id", "text")
    return (
        dealt.select("place.*", "doc_id", "text")
        .repartition(ranges, "range")
        .sortWithinPartitions("range", "guest", F.desc("doc_id"))
        .mapInArrow(_compared, _SCHEMA)
        .withColumn("doc_id", tables.original_id())
    )
