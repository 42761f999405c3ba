"""Near-duplicate documents: groups linked by a high overlap of their word shingles.

Two documents are linked when the Jaccard similarity of their sets of five-word shingles reaches a
threshold; groups are what links connect. The steps:

1. Each document gets its set's size, a digest of the whole set and 64 MinHash coordinates.
   Documents with equal sets are one from here on.
2. Every coordinate value is a posting list. Two documents above the threshold agree in at least
   ``MATCHES`` coordinates (at similarity 0.75 all but about 3 pairs in a million do), so each needs
   posting only under a prefix of its values, rarest first: values that nobody shares come first and
   cost nothing, and values shared by thousands of unrelated documents fall outside.
3. Inside a list, collisions are counted over all coordinates. A pair that is already connected, or
   whose lists differ too early, is skipped; only links that connect something new are returned.
4. What these links connect is compared on the full shingle sets, again returning only links that
   connect something new.

Long lists and large groups are dealt into blocks of bounded size (``meetings``): nothing is capped, no
step returns all pairs of a group, and texts of a group of near copies move about once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmeter.llm import tables
from tripmeter.llm.components import components
from tripmeter.llm.groups import spanning_links, whole_groups
from tripmeter.llm.meetings import DEALT, spanning_group_links
from tripmeter.llm.text_arrays import LOWER, mixed, slices, text_bytes, word_bounds, word_hashes

SHINGLE_WORDS = 5
COORDINATES = 64
MATCHES = 32
LIST_BLOCK = 4096
SET_BLOCK = 1_000_000
NAMELESS = 2**63 - 2**53

_ORDER_CODES = mixed(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)
_FACTORS = mixed(np.arange(101, 101 + COORDINATES, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = mixed(np.arange(501, 501 + COORDINATES, dtype=np.uint64))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingles as 64-bit hashes.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case. A text of fewer
    than five words has one shingle, its whole word sequence; a text without words has none.
    """
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends = word_bounds(data, offsets)
    words = word_hashes(data, starts, ends)
    runs = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), dtype=np.uint64)
    for i, code in enumerate(_ORDER_CODES):
        runs += words[i : i + len(runs)] * code
    runs = mixed(runs)
    bounds = np.searchsorted(starts, offsets)
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if last - first >= SHINGLE_WORDS:
            yield np.unique(runs[first : last - SHINGLE_WORDS + 1])
        elif last > first:
            few = words[first:last] * _ORDER_CODES[: last - first]
            yield mixed(few.sum(keepdims=True) + np.uint64(last - first))
        else:
            yield np.empty(0, dtype=np.uint64)


def _signature(shingles: np.ndarray) -> np.ndarray:
    """The least of each coordinate's 32-bit hashes over a set."""
    least = np.full(COORDINATES, 2**32 - 1, dtype=np.uint64)
    for at in range(0, len(shingles), 4096):
        part = _FACTORS[:, None] * shingles[None, at : at + 4096]
        part += _SHIFTS[:, None]
        np.minimum(least, part.min(axis=1) >> np.uint64(32), out=least)
    return least.astype(np.uint32)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sizes, digests, signatures = [], [], []
        for shingles in shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            filled = len(shingles) > 0
            digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if filled else None)
            signatures.append(_signature(shingles).tobytes() if filled else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())],
            ["doc_id", "n_shingles", "digest", "signature"],
        )


def _coordinate_values(signature: Column) -> Column:
    """Each coordinate with its value as one number."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(COORDINATES - 1)),
        lambda i: F.shiftleft(i.cast("long"), 32)
        + F.conv(F.hex(F.substring(signature, i * 4 + 1, F.lit(4))), 16, 10).cast("long"),
    )


def _links(pairs: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    a = np.concatenate([p[0] for p in pairs]) if pairs else np.empty(0, dtype=np.int64)
    b = np.concatenate([p[1] for p in pairs]) if pairs else np.empty(0, dtype=np.int64)
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _collided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between members of posting lists that agree in enough coordinates."""
    for table, bounds in whole_groups(batches, ["group", "low", "high"]):
        member = table.column("node").to_numpy()
        data, _ = text_bytes(table.column("signature").combine_chunks())
        coordinates = data.view(np.uint32).reshape(len(member), COORDINATES)
        sizes = np.diff(bounds)
        group = np.repeat(np.arange(len(sizes)), sizes)
        small = np.repeat(sizes <= 4, sizes)
        pairs = []
        for step in range(1, 4):
            near = np.flatnonzero((group[step:] == group[:-step]) & small[step:])
            equal = (coordinates[near] == coordinates[near + step]).sum(axis=1)
            near = near[equal >= MATCHES]
            pairs.append((member[near], member[near + step]))
        for first, last in zip(bounds[:-1][sizes > 4].tolist(), bounds[1:][sizes > 4].tolist()):
            own = coordinates[first:last]

            def matches(i: int, rest: np.ndarray, own: np.ndarray = own) -> np.ndarray:
                return (own[rest] == own[i]).sum(axis=1) >= MATCHES

            links = np.array(spanning_links(last - first, matches), dtype=np.int64).reshape(-1, 2) + first
            pairs.append((member[links[:, 0]], member[links[:, 1]]))
        yield _links(pairs)


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"))], pa.binary())
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in DEALT), sets], [*DEALT, "shingles"])


def _confirmed(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links within groups whose full sets reach the threshold."""
    for table, bounds in whole_groups(batches, ["group", "low", "high"]):
        member = table.column("node").to_numpy()
        data, offsets = text_bytes(table.column("shingles").combine_chunks())
        shingles, offsets = data.view(np.uint64), offsets // 8
        pairs = []
        for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            sizes = np.diff(offsets[first : last + 1])
            own = shingles[offsets[first] : offsets[last]]
            owner = np.repeat(np.arange(last - first), sizes)
            _, code, times = np.unique(own, return_inverse=True, return_counts=True)
            shared = times[code] > 1
            code, owner = code[shared], owner[shared]
            common = np.bincount(owner, minlength=last - first)
            begins = np.searchsorted(owner, np.arange(last - first + 1))
            marked = np.zeros(len(times), dtype=bool)

            def matches(i: int, rest: np.ndarray) -> np.ndarray:
                most = np.minimum(common[i], common[rest])
                hit = (100 + percent) * most >= percent * (sizes[i] + sizes[rest])
                if hit.any():
                    mine = code[begins[i] : begins[i + 1]]
                    marked[mine] = True
                    both = np.bincount(owner[marked[code]], minlength=len(sizes))[rest]
                    marked[mine] = False
                    hit &= (100 + percent) * both >= percent * (sizes[i] + sizes[rest])
                return hit

            links = np.array(spanning_links(last - first, matches), dtype=np.int64).reshape(-1, 2) + first
            pairs.append((member[links[:, 0]], member[links[:, 1]]))
        yield _links(pairs)


def _candidate_links(sets: DataFrame) -> DataFrame:
    """Links between distinct sets whose signatures agree in at least ``MATCHES`` coordinates."""
    posted = sets.select("doc_id", F.explode(_coordinate_values(F.col("signature"))).alias("value"))
    shared = posted.groupBy("value").count().where("count > 1")
    prefixes = (
        posted.join(shared, "value")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("count", "value"))).alias("lists"))
        .where(F.size("lists") >= MATCHES)
        .withColumn("lists", F.slice("lists", F.lit(1), F.size("lists") - MATCHES + 1))
    )
    members = tables.stored(prefixes, "prefixes").select(F.col("doc_id").alias("node"), F.explode("lists").alias("list"))
    members = members.select(
        F.col("list.value").alias("group"), "node", F.lit(1).alias("size"), F.col("list.count").alias("group_size")
    )
    signatures = sets.select(F.col("doc_id").alias("node"), "signature")

    def linked(dealt: DataFrame) -> DataFrame:
        return _grouped(dealt.join(signatures, "node")).mapInArrow(_collided, "a long, b long")

    return spanning_group_links(members, LIST_BLOCK, linked)


def _grouped(dealt: DataFrame) -> DataFrame:
    return dealt.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high")


def _confirmed_links(candidates: DataFrame, sets: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links, checked on full shingle sets, among documents that ``candidates`` (node, component) connect."""
    members = candidates.unionByName(candidates.select(F.col("component").alias("node"), "component").distinct())
    members = members.join(sets.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("size")), "node")
    members = tables.stored(members.withColumnRenamed("component", "group"), "candidates")
    groups = members.groupBy("group").agg(F.count("*").alias("members"), F.sum("size").alias("group_size"))
    members = tables.joined_to_groups(members, tables.stored(groups, "groups"), "group", "members", members.count())
    texts = texts.withColumnRenamed("doc_id", "node")

    def linked(dealt: DataFrame) -> DataFrame:
        found = dealt.join(texts, "node").mapInArrow(_with_sets, "group long, low int, high int, node long, shingles binary")
        return _grouped(found).mapInArrow(partial(_confirmed, percent=percent), "a long, b long")

    return spanning_group_links(members, SET_BLOCK, linked)


def _own_numbers(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, where each row without an id has a number of its own from ``NAMELESS`` on."""
    texts = tables.told_apart(docs)
    number = F.when(F.col("doc_id") == tables.NO_ID, F.col("row") + NAMELESS).otherwise(F.col("doc_id"))
    return texts.select(number.alias("doc_id"), "text")


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Per document ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id that links of at least ``percent`` per cent similarity reach,
    and ``kept`` marks that document. Null and empty texts and texts without words have no shingles
    and link with nothing. Each row without an id is a document of its own, after all others in order; a group
    of such rows alone has no ``component_id``. Beside them, ids must be smaller than ``NAMELESS``.
    """
    nameless = not docs.where("doc_id is null").isEmpty()
    texts = _own_numbers(docs) if nameless else tables.identified(docs)
    sketches = tables.stored(
        texts.mapInArrow(_sketched, "doc_id long, n_shingles long, digest binary, signature binary"), "sketches"
    )
    sets = (
        sketches.where("digest is not null")
        .groupBy("digest")
        .agg(F.min(F.struct("doc_id", "n_shingles", "signature")).alias("first"), F.count("*").alias("copies"))
        .select("digest", "copies", "first.*")
    )
    sets = tables.stored(sets, "sets")
    links = _confirmed_links(components(_candidate_links(sets)), sets, texts, percent)
    groups = components(links).withColumnRenamed("node", "doc_id")
    classes = sets.join(groups, "doc_id", "left").select(
        "digest", "copies", F.coalesce("component", "doc_id").alias("component_id")
    )
    classes = tables.stored(classes, "classes")
    shown = lambda name: (F.when(F.col(name) < NAMELESS, F.col(name)) if nameless else F.col(name)).alias(name)
    empty = sketches.where("digest is null").withColumn("component_id", F.col("doc_id"))
    return (
        tables.joined_to_groups(sketches, classes, "digest", "copies", sketches.count())
        .unionByName(empty, allowMissingColumns=True)
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
        .select(shown("doc_id"), "n_shingles", shown("component_id"), "kept")
    )
