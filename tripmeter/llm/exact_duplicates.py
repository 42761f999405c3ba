"""Exact duplicates of a batch of documents, against an immutable snapshot and within the batch.

A snapshot keeps one entry per distinct text, dealt into buckets by digest, and one static
binary-fuse filter per bucket (about nine bits per text, no false negatives, one false positive in
256). A new batch is grouped by digest first; each distinct digest is then tested against its
bucket's filter. Only those that pass are joined with the snapshot's entries, and their texts are
compared byte by byte. Filters live and travel by bucket, so no task holds more than its buckets'.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmeter.functions.membership import may_match
from tripmeter.llm import tables
from tripmeter.llm.text_arrays import mixed

BUCKET_TEXTS = 100_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """A-Z in lower case, nothing else changed; null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)


def _slots(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Each key's one slot in three neighbouring segments, and its fingerprint."""
    hashed = mixed(keys ^ mixed(np.array([seed], dtype=np.uint64)))
    first = (hashed >> np.uint64(32)) * np.uint64(segments - 2) >> np.uint64(32)
    mask = np.uint64(segment - 1)
    inner = np.stack([hashed & mask, (hashed >> np.uint64(11)) & mask, (hashed >> np.uint64(22)) & mask])
    slots = (first + np.arange(3, dtype=np.uint64)[:, None]) * np.uint64(segment) + inner
    return slots.astype(np.int64), mixed(hashed).astype(np.uint8)


def build_filter(keys: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Seed, segment size and slots of a binary-fuse filter over distinct 64-bit keys.

    Keys are peeled off slots that only they use, many at a time, and given values in reverse, so
    that the three slots of each key combine to its fingerprint. A seed that leaves keys over is
    replaced by the next.
    """
    segment = 1 << max(2, min(11, int(np.log2(max(len(keys), 4)) * 0.75)))
    segments = int(np.ceil((1.125 + 2.0 / np.log2(len(keys) + 4)) * len(keys) / segment)) + 3
    for seed in range(1000):
        slots, prints = _slots(keys, seed, segment, segments)
        size = segment * segments
        users = np.bincount(slots.ravel(), minlength=size)
        code = np.zeros(size, dtype=np.int64)
        np.bitwise_xor.at(code, slots.ravel(), np.tile(np.arange(len(keys)), 3))
        layers, left = [], len(keys)
        single = np.flatnonzero(users == 1)
        while len(single):
            key, at = np.unique(code[single], return_index=True)
            layers.append((key, single[at]))
            left -= len(key)
            gone = slots[:, key]
            np.subtract.at(users, gone.ravel(), 1)
            np.bitwise_xor.at(code, gone.ravel(), np.tile(key, 3))
            touched = np.unique(gone)
            single = touched[users[touched] == 1]
        if not left:
            table = np.zeros(size, dtype=np.uint8)
            for key, own in reversed(layers):
                table[own] = 0
                table[own] = np.bitwise_xor.reduce(table[slots[:, key]], axis=0) ^ prints[key]
            return seed, segment, table
    raise ValueError("keys are not distinct")


def may_contain(keys: np.ndarray, seed: int, segment: int, table: np.ndarray) -> np.ndarray:
    """False only for keys that the filter was not built over."""
    slots, prints = _slots(keys, seed, segment, len(table) // segment)
    return np.bitwise_xor.reduce(table[slots], axis=0) == prints


def _keys(digests: pd.Series) -> np.ndarray:
    return np.array([int(d[:16], 16) for d in digests], dtype=np.uint64)


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the SHA-256 ``digest`` of each document's normalised text."""
    return tables.identified(docs).withColumn("digest", F.sha2(normalised(F.col("text")), 256))


def _numbered(docs: DataFrame, side: int) -> DataFrame:
    """Digests without texts, stored with ``row``: odd and even ``side`` never share a number."""
    row = F.monotonically_increasing_id() * 2 + side
    return tables.stored(digests(docs).select("doc_id", row.alias("row"), "digest"), "digests")


def grouped(rows: DataFrame) -> DataFrame:
    """One row per distinct digest: ``keep``, the row with the largest id that has it, and how many do."""
    return rows.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size"))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).alias("bucket")


def snapshot_filters(entries: DataFrame, buckets: int) -> DataFrame:
    """One filter per bucket of a snapshot's distinct digests."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        seed, segment, table = build_filter(np.unique(_keys(rows["digest"])))
        return pd.DataFrame(
            {"bucket": rows["bucket"][:1], "seed": seed, "segment": segment, "slots": [table.tobytes()]}
        )

    dealt = entries.select(_bucket(buckets), "digest")
    return dealt.groupBy("bucket").applyInPandas(build, "bucket long, seed int, segment int, slots binary")


def _passed(incoming: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The incoming digests that their bucket's filter lets through."""

    def test(rows: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        if own.empty or rows.empty:
            return rows[["digest", "keep_id"]][:0]
        f = own.iloc[0]
        hit = may_contain(_keys(rows["digest"]), int(f["seed"]), int(f["segment"]), np.frombuffer(f["slots"], np.uint8))
        return rows.loc[hit, ["digest", "keep_id"]]

    dealt = incoming.select(_bucket(buckets), "digest", F.col("keep.doc_id").alias("keep_id"))
    return dealt.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(test, "digest string, keep_id long")


def known_in_snapshot(incoming: DataFrame, entries: DataFrame, texts: DataFrame) -> DataFrame:
    """Incoming digests whose text the snapshot holds, with the snapshot's ``old`` row and ``old_size``.

    ``incoming`` and ``entries`` are as ``grouped`` returns them, ``texts`` as ``digests`` does. A digest counts only if the two
    texts are equal byte for byte after normalisation.
    """
    buckets = max(1, -(-entries.count() // BUCKET_TEXTS))
    passed = _passed(incoming, snapshot_filters(entries, buckets), buckets)
    old = entries.select("digest", F.col("keep").alias("old"), F.col("group_size").alias("old_size"))
    pairs = tables.stored(passed.join(old, "digest"), "pairs")
    sides = pairs.select("digest", F.explode(F.array("keep_id", "old.doc_id")).alias("doc_id"))
    # Few texts are compared, so the others are left out before texts are shuffled.
    wanted = may_match(texts, F.xxhash64("digest"), pairs.select(F.xxhash64("digest")))
    found = sides.join(wanted, ["doc_id", "digest"]).select("digest", normalised(F.col("text")).alias("text"))
    equal = found.groupBy("digest").agg((F.min("text") == F.max("text")).alias("equal")).where("equal")
    return pairs.join(equal.select("digest"), "digest").select("digest", "old", "old_size")


def exact_duplicates(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """Groups of equal texts over a snapshot and a new batch; the largest id of a group stays.

    Returns for every row of both ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. Texts are equal when identical after lower-casing A-Z; null counts as empty,
    so null and empty texts form one group. Missing ids count as the smallest. Of several rows with
    the largest id one stays.
    """
    new, old = _numbered(batch, 1), _numbered(snapshot, 0)
    incoming, entries = tables.stored(grouped(new), "incoming"), tables.stored(grouped(old), "entries")
    texts = digests(batch).unionByName(digests(snapshot))
    known = known_in_snapshot(incoming, entries, texts)
    size = F.col("group_size") + F.coalesce("old_size", F.lit(0))
    merged = incoming.join(known, "digest", "left").select(
        "digest", F.greatest("keep", "old").alias("keep"), size.alias("group_size")
    )
    groups = merged.unionByName(entries.join(known, "digest", "left_anti").select(merged.columns))
    rows, groups = new.unionByName(old), tables.stored(groups, "groups")
    return tables.joined_to_groups(rows, groups, "digest", "group_size", rows.count()).select(
        tables.original_id(),
        tables.original_id("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.struct("doc_id", "row") == F.col("keep")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def split_by_age(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The older half of a table by id, as a snapshot, and the newer half, as a batch; null ids are old."""
    middle = docs.agg(F.percentile_approx("doc_id", 0.5, 1000)).first()[0]
    newer = F.coalesce(F.col("doc_id") > F.lit(middle), F.lit(False))
    return docs.where(~newer), docs.where(newer)
