"""Packing pieces of documents into as few training sequences of fixed length as possible.

Pieces are dealt into groups that one task can hold, and each group is packed best fit first,
longest piece first. Dual-feasible functions then bound from below how many sequences the group
needs at all. Groups that meet their bound are proven best and done; the others exchange their
pieces among each other and are packed again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmeter.llm import tables

GROUP_PIECES = 50_000
ROUNDS = 4


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; every piece goes where the least room is left over."""
    sequences, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = used = 0  # bit r of rooms is set while some sequence has room r
    sizes = lengths.tolist()
    for i in np.argsort(-lengths, kind="stable").tolist():
        fitting = rooms >> sizes[i]
        if fitting:
            room = sizes[i] + (fitting & -fitting).bit_length() - 1
            sequence = by_room[room].pop()
            rooms ^= (not by_room[room]) << room
        else:
            room, sequence, used = capacity, used, used + 1
        sequences[i], offsets[i] = sequence, capacity - room
        if left := room - sizes[i]:
            by_room[left].append(sequence)
            rooms |= 1 << left
    return sequences, offsets


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing can go below.

    Two families of dual-feasible functions are tried: one counts pieces over ``capacity - e`` as
    whole sequences and drops those under ``e``; the other rounds lengths to multiples of
    ``capacity / k``.
    """
    counts, sizes = np.bincount(lengths, minlength=capacity + 1), np.arange(capacity + 1)
    volume = np.concatenate([[0], np.cumsum(counts * sizes)])
    pieces = np.concatenate([[0], np.cumsum(counts)])
    e = np.arange(capacity // 2 + 1)
    middle = volume[capacity - e + 1] - volume[e]
    best = int((pieces[-1] - pieces[capacity - e + 1] - (-middle // capacity)).max())
    for k in range(1, 20):
        parts, odd = np.divmod((k + 1) * sizes, capacity)
        rounded = np.where(odd == 0, sizes * k, parts * capacity)
        best = max(best, -(-int((counts * rounded).sum()) // (capacity * k)))
    return best


def _pack_group(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    lengths = pieces["length"].to_numpy()
    sequences, offsets = best_fit(lengths, capacity)
    used, least = int(sequences.max()) + 1, least_sequences(lengths, capacity)
    return pieces.assign(sequence_id=pieces["_group"] * 2**32 + sequences, offset=offsets, _used=used, _least=least)


def packed(pieces: DataFrame, capacity: int = 2048, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; needs ``doc_id``, ``piece`` and ``length``.

    Every length must lie between 1 and ``capacity``. Offsets within a sequence have no gaps. Equal
    pieces, and rows that repeat an id, are packed each on their own.
    """
    schema = T.StructType(
        [*pieces.schema.fields, T.StructField("_group", T.LongType())]
        + [T.StructField(n, T.LongType()) for n in ("sequence_id", "offset", "_used", "_least")]
    )

    def pack(rows: DataFrame, groups: int, turn: int) -> DataFrame:
        group = F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(groups)) + (turn << 24)
        dealt = rows.select(*pieces.columns, group.alias("_group"))
        pack_group = lambda group_rows: _pack_group(group_rows, capacity)
        return tables.stored(dealt.groupBy("_group").applyInPandas(pack_group, schema), "packed")

    def used(rows: DataFrame) -> tuple[int, int]:
        groups = rows.select("_group", "_used").distinct()
        return groups.agg(F.count("*"), F.coalesce(F.sum("_used"), F.lit(0))).first()

    done, rows = [], pack(pieces, 1 + pieces.count() // group_pieces, 0)
    for turn in range(1, ROUNDS):
        gaps = rows.where("_used > _least")
        groups, sequences = used(gaps)
        if groups < 2:
            break
        again = pack(gaps, groups, turn)
        if used(again)[1] >= sequences:
            break
        done.append(rows.where("_used = _least"))
        rows = again
    for part in done:
        rows = rows.unionByName(part)
    return rows.drop("_group", "_used", "_least")
