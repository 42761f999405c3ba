"""Near-duplicate vectors: every pair above a cosine, found where both exceed the same directions.

Many fixed directions serve as filters. A vector is posted under each direction in whose spherical cap
it lies, that is, whose cosine with it exceeds a threshold. Vectors close to each other lie in many of
the same caps, others hardly meet. The directions are the products of random codes: each half of a
vector's coordinates has a small code book of its own, and a direction is one entry of each. So all
directions that a vector exceeds are decoded from a few sums, though they outnumber the vectors.

1. Equal vectors are counted as one. Each is posted with a short sketch of its signs.
2. Members of a posting list with similar sketches are candidates. What candidates connect comes
   together once, or under its directions again if it is too large for that.
3. There the cosines are computed in double precision. A pair that meets under several directions
   counts under the first of them, so every pair found adds one link.

The number of directions grows with the table, which keeps posting lists short. Long lists are dealt
into blocks. Counting the links within a very large group of different but mutually near vectors takes
time with the square of that group; copies don't.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cache, partial
from math import acos, ceil, pi, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmeter.llm import tables
from tripmeter.llm.components import components
from tripmeter.llm.groups import spanning_links, whole_groups

CODES = 16
LIST_ROWS = 6
BLOCK = 8192
SKETCH_BITS = 128
LEAST_DIMENSIONS = 8
POSTED = "row long, vec_id long, digest binary, sketch binary, places array<long>"


@cache
def _rotation(dimensions: int) -> np.ndarray:
    """A fixed random rotation, so that no coordinate is special, then directions for sketches."""
    chance = np.random.default_rng(dimensions)
    turned = np.linalg.qr(chance.standard_normal((dimensions, dimensions)))[0]
    return np.hstack([turned, chance.standard_normal((dimensions, SKETCH_BITS))])


@cache
def _code(dimensions: int, entries: int, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Which coordinates form the two halves in one code, and a book of directions for each half."""
    chance = np.random.default_rng((dimensions, entries, number))
    halves = np.array_split(chance.permutation(dimensions), 2)
    books = [chance.standard_normal((len(half), entries)) for half in halves]
    return *halves, *(book / np.linalg.norm(book, axis=0) / sqrt(2) for book in books)


@cache
def cap_cosine(dimensions: int, share: float) -> float:
    """The cosine that this share of random vectors exceeds with a fixed direction."""
    cosines = np.linspace(1, -1, 200_001)[1:-1]
    density = (1 - cosines**2) ** ((dimensions - 3) / 2)
    return float(cosines[np.searchsorted(np.cumsum(density) / density.sum(), share)])


def exceeded(turned: np.ndarray, entries: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of unit vectors and the directions they exceed: one in each code on average.

    The direction nearest to a vector in a code always counts, so each vector has ``CODES`` at least.
    """
    least = cap_cosine(turned.shape[1], min(0.5, 1 / entries**2))
    rows, places = [], []
    for number in range(CODES):
        one, other, book, other_book = _code(turned.shape[1], entries, number)
        first, second = turned[:, one] @ book, turned[:, other] @ other_book
        best = second.max(axis=1)
        bound = np.minimum(least, first.max(axis=1) + best - 1e-9)
        row, a = np.nonzero(first >= (bound - best)[:, None])
        at, b = np.nonzero(second[row] >= (bound[row] - first[row, a])[:, None])
        rows.append(row[at])
        places.append((a[at] * entries + b) * CODES + number)
    return np.concatenate(rows), np.concatenate(places)


def unit_vectors(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and unit vectors in double precision, by number of dimensions, without unusable ones.

    Unusable are null and zero vectors and those with components that are null or not finite.
    """
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(False).astype(np.int64)
    values = vectors.flatten().to_numpy(False).astype(np.float64)
    begins = np.cumsum(lengths) - lengths
    for size in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == size)
        found = values[begins[rows][:, None] + np.arange(size)]
        usable = np.isfinite(found).all(axis=1) & (found != 0).any(axis=1)
        rows, found = rows[usable], found[usable]
        found = found / np.abs(found).max(axis=1, keepdims=True)
        yield rows, found / np.linalg.norm(found, axis=1, keepdims=True)


def _posted(batches: Iterator[pa.RecordBatch], entries: int) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in (whole.slice(at, 512) for at in range(0, whole.num_rows, 512)):
            digests, sketches, places = ([None] * batch.num_rows for _ in range(3))
            for rows, found in unit_vectors(batch.column("embedding")):
                size = found.shape[1]
                found = np.pad(found, [(0, 0), (0, max(0, LEAST_DIMENSIONS - size))])
                turned = found @ _rotation(found.shape[1])
                signs = np.packbits(turned[:, found.shape[1] :] > 0, axis=1)
                row, place = exceeded(turned[:, : found.shape[1]], entries)
                place = (place << 16) + size
                order = np.lexsort((place, row))
                parts = np.split(place[order], np.cumsum(np.bincount(row, minlength=len(rows)))[:-1])
                for i, at in enumerate(rows.tolist()):
                    digests[at] = hashlib.blake2b(found[i, :size].tobytes(), digest_size=16).digest()
                    sketches[at], places[at] = signs[i].tobytes(), parts[i]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"),
                    batch.column("vec_id"),
                    pa.array(digests, pa.binary()),
                    pa.array(sketches, pa.binary()),
                    pa.array(places, pa.list_(pa.int64())),
                ],
                [c.split()[0] for c in POSTED.split(", ")],
            )


def _dealt(rows: DataFrame) -> DataFrame:
    """Bring the rows of each ``place`` together, those of large places in blocks of ``BLOCK`` rows.

    Every two blocks (``low``, ``high``) of a place form a group; ``own`` is a row's block.
    """
    large = tables.stored(rows.groupBy("place").count().where(F.col("count") > BLOCK), "large-places")
    blocks = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda i: F.struct(F.least("own", i).alias("low"), F.greatest("own", i).alias("high")),
    )
    dealt = rows.join(large, "place", "left").withColumn("blocks", blocks).withColumn("own", own)
    dealt = dealt.withColumn("pair", F.explode(pairs)).select("*", "pair.*").drop("count", "blocks", "pair")
    return dealt.repartition("place", "low", "high").sortWithinPartitions("place", "low", "high")


def _alike(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Links that connect members of a group whose sketches differ in ``most`` bits at most."""
    for table, bounds in whole_groups(batches, ["place", "low", "high"]):
        node = table.column("node").to_numpy()
        signs = np.frombuffer(b"".join(table.column("sketch").to_pylist()), dtype=np.uint64).reshape(len(node), -1)
        sizes = np.diff(bounds)
        group, small = np.repeat(np.arange(len(sizes)), sizes), np.repeat(sizes <= 16, sizes)
        pairs = []
        for step in range(1, min(16, int(sizes.max()))):
            near = np.flatnonzero((group[step:] == group[:-step]) & small[step:])
            near = near[np.bitwise_count(signs[near] ^ signs[near + step]).sum(axis=1) <= most]
            pairs.append(np.stack([near, near + step]))
        for first, last in zip(bounds[:-1][sizes > 16].tolist(), bounds[1:][sizes > 16].tolist()):
            own = signs[first:last]

            def matches(i: int, rest: np.ndarray, own: np.ndarray = own) -> np.ndarray:
                return np.bitwise_count(own[rest] ^ own[i]).sum(axis=1) <= most

            pairs.append(np.array(spanning_links(last - first, matches), dtype=np.int64).reshape(-1, 2).T + first)
        a, b = np.concatenate([np.empty((2, 0), dtype=np.int64), *pairs], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["a", "b"])


def links_within(
    vectors: np.ndarray, copies: np.ndarray, own: np.ndarray, earlier: list[np.ndarray], cosine: float
) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """How many vectors each member of a group is linked with, and links that connect all these.

    ``copies`` weighs the members. Where a group joins two blocks, ``own`` tells them apart and only
    pairs across count. Pairs that share one of their ``earlier`` places have been counted there.
    """
    posted = defaultdict(list)
    for i, places in enumerate(earlier):
        for place in places.tolist():
            posted[place].append(i)
    across = (own != own[0]).any()
    counts, part, links = np.zeros(len(vectors), dtype=np.int64), np.arange(len(vectors)), []
    for begin in range(0, len(vectors), 512):
        near = vectors[begin : begin + 512] @ vectors.T >= cosine
        if across:
            near &= own[begin : begin + 512, None] != own
        for i in range(begin, begin + len(near)):
            row = near[i - begin]
            row[i] = False
            for place in earlier[i].tolist():
                row[posted[place]] = False
        counts[begin : begin + 512] = near @ copies
        for i in (np.flatnonzero(near.any(axis=1)) + begin).tolist():
            found = np.flatnonzero(near[i - begin])
            parts, first = np.unique(part[found], return_index=True)
            new = parts != part[i]
            if new.any():
                links += [(i, j) for j in found[first[new]].tolist()]
                part[np.isin(part, parts[new])] = part[i]
    return counts, links


def _linked(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Links as ``a`` and ``b``, and each vector's number of links as ``n`` in rows of ``a = b``."""
    for table, bounds in whole_groups(batches, ["place", "low", "high"]):
        column = lambda name: table.column(name).combine_chunks()
        node, copies, own, place = (column(c).to_numpy() for c in ("node", "copies", "own", "place"))
        found = []
        for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if last - first == 1:
                continue
            members = slice(first, last)
            _, vectors = next(unit_vectors(column("embedding")[members]))
            places = column("places")[members]
            earlier = [np.array(p, dtype=np.int64) for p in places.to_pylist()]
            earlier = [p[p < place[first]] for p in earlier]
            counts, links = links_within(vectors, copies[members], own[members], earlier, cosine)
            i = np.flatnonzero(counts)
            found.append(np.stack([node[first + i], node[first + i], counts[i]]))
            a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T + first
            found.append(np.stack([node[a], node[b], np.zeros(len(a), dtype=np.int64)]))
        a, b, n = np.concatenate([np.empty((3, 0), dtype=np.int64), *found], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(n)], ["a", "b", "n"])


def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Per row of ``vec_id`` and ``embedding``: ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked when their cosine reaches ``cosine``; ``n_links`` counts a vector's links,
    ``component_id`` is the smallest id that links reach, and ``kept`` marks its row. Unusable vectors
    (see ``unit_vectors``) link with nothing, nor do vectors of different length. Rows without an id come
    before all others. Rows that repeat an id are vectors of their own, of which one at most is kept.
    """
    ids = vectors.select(vectors["vec_id"].cast("long").alias("doc_id"), vectors["embedding"].cast("array<double>").alias("embedding"))
    rows = tables.numbered(ids).select(F.col(tables.ROW).alias("row"), F.col("doc_id").alias("vec_id"), "embedding")
    total = rows.count()
    entries = max(4, ceil(sqrt(total / LIST_ROWS)))
    posted = tables.stored(rows.mapInArrow(partial(_posted, entries=entries), POSTED), "posted-vectors")
    first = F.min(F.struct("row", "vec_id", "sketch", "places")).alias("first")
    classes = posted.where("digest is not null").groupBy("digest").agg(first, F.count("*").alias("copies"))
    classes = classes.select("digest", "copies", F.col("first.row").alias("node"), "first.vec_id", "first.sketch", "first.places")
    classes = tables.stored(classes, "distinct-vectors")

    angle = acos(cosine) / pi
    most = ceil(SKETCH_BITS * angle + 4.5 * sqrt(SKETCH_BITS * angle * (1 - angle)))
    lists = classes.select("node", "sketch", F.explode("places").alias("place"))
    candidates = components(_dealt(lists).mapInArrow(partial(_alike, most=most), "a long, b long"))
    candidates = candidates.unionByName(candidates.select(F.col("component").alias("node"), "component").distinct())
    sizes = candidates.groupBy("component").agg(F.count("*").alias("size"))
    places = F.when(F.col("size") <= BLOCK, F.array("component")).otherwise(F.col("places"))
    meeting = (
        candidates.join(sizes, "component")
        .join(classes, "node")
        .select("node", "copies", places.alias("places"))
        .join(rows.select(F.col("row").alias("node"), "embedding"), "node")
        .withColumn("place", F.explode("places"))
    )
    links = tables.stored(_dealt(meeting).mapInArrow(partial(_linked, cosine=cosine), "a long, b long, n long"), "vector-links")

    counts = links.where("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    heads = classes.select(F.col("node").alias("component"), F.col("vec_id").alias("component_id"))
    found = (
        classes.join(counts, "node", "left")
        .join(components(links.select("a", "b")), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
        .withColumn("n_links", F.col("copies") - 1 + F.coalesce("n", F.lit(0)))
        .join(heads, "component")
        .select("digest", "copies", "n_links", "component", "component_id")
    )
    found = tables.stored(found, "vector-groups")
    alone = posted.where("digest is null").select("vec_id", F.lit(0).alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    return (
        tables.joined_to_groups(posted.select("row", "vec_id", "digest"), found, "digest", "copies", total)
        .withColumn("kept", F.col("row") == F.col("component"))
        .select("vec_id", "n_links", "component_id", "kept")
        .unionByName(alone)
    )
