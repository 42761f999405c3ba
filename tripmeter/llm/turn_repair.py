"""Repair of conversations whose turns were lost, doubled, cut off or given to the wrong role.

A repaired conversation is empty, or has an optional system turn and then users and assistants in
turn, an assistant last. To get there each turn is kept (K), given to the role that is due (R) or
deleted (D), and empty turns are inserted (I). The letters of these edits, in order, are a
conversation's audit. Of the cheapest audits the alphabetically least one is taken:

1. A table of costs holds, for every turn and every state of the pattern, what the rest costs at least.
2. In each of these cells the least letter among the cheapest edits leads to the next cell.
3. Cells are ranked by the first 1, 2, 4, ... letters of their audits, each time by joining two
   neighbouring halves. The ranks choose between the ways to begin, and the doubled pointers spell
   out the chosen audit, without ever comparing two audits letter by letter.

Only roles, turn numbers and digests of texts are brought together per conversation. Texts stream
past the finished audit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmeter.llm import tables
from tripmeter.llm.groups import whole_groups

RENAME, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
LETTERS = np.frombuffer(b"\0DIKR", dtype=np.uint8)

#: States of the pattern: all turns go; a system turn, a first user, an assistant, another user is due.
NOTHING, SYSTEM, FIRST, ANSWER, MORE = range(5)
BEGINNINGS = (NOTHING, SYSTEM, FIRST)
AFTER = np.array([NOTHING, FIRST, ANSWER, MORE, ANSWER])
DUE = np.array([0, ord("s"), ord("u"), ord("a"), ord("u")])
NEVER = 1 << 60

AUDITS = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
)


def cheapest_rests(roles: list[int], unusable: list[bool], cut_off: list[bool], ends: set[int]) -> np.ndarray:
    """Least cost of the rest of its conversation, for every cell: one row per turn and state.

    ``roles`` are initials as byte values. Each conversation is closed by one more entry, whose
    places are ``ends``.
    """
    costs = [None] * len(roles)
    nothing = system = first = answer = more = NEVER
    for i in range(len(roles) - 1, -1, -1):
        if i in ends:
            nothing, system, first, answer, more = 0, NEVER, NEVER, NEVER, 0
        else:
            kept = NEVER if unusable[i] else CUT_OFF if cut_off[i] else 0
            as_user = kept if roles[i] == 117 else kept + RENAME
            as_assistant = kept if roles[i] == 97 else kept + RENAME
            nothing, system, first, answer, more = (
                nothing + DELETE,
                min(system + DELETE, kept + first if roles[i] == 115 else NEVER),
                min(first + DELETE, as_user + answer),
                min(answer + DELETE, as_assistant + more),
                min(more + DELETE, as_user + answer),
            )
        answer, more = min(answer, more + INSERT), min(more, answer + INSERT)
        first = min(first, answer + INSERT)
        costs[i] = (nothing, system, first, answer, more)
    return np.minimum(np.array(costs, dtype=np.int64).reshape(-1, 5), NEVER)


def first_edits(
    costs: np.ndarray, roles: np.ndarray, unusable: np.ndarray, cut_off: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each cell's least letter among its cheapest edits (0 for none), and the cell it leads to."""
    cells = np.arange(costs.size).reshape(costs.shape)
    letters, targets = np.zeros(costs.shape, dtype=np.int64), cells.copy()
    last = np.zeros(len(costs), dtype=bool)
    last[ends] = True
    use = np.where(unusable, NEVER, np.where(cut_off, CUT_OFF, 0))
    below = np.minimum(np.arange(len(costs)) + 1, len(costs) - 1)
    for state in range(5):
        after, own = AFTER[state], costs[:, state]
        fits, turns = roles == DUE[state], (own < NEVER) & ~last
        options = [(DELETE + costs[below, state], turns, 1, cells[below, state])]
        if state not in (NOTHING, SYSTEM):
            options.append((INSERT + costs[:, after], own < NEVER, 2, cells[:, after]))
        if state != NOTHING:
            options.append((use + costs[below, after], turns & fits, 3, cells[below, after]))
        if state not in (NOTHING, SYSTEM):
            options.append((RENAME + use + costs[below, after], turns & ~fits, 4, cells[below, after]))
        for cost, possible, letter, target in options:
            chosen = possible & (cost == own) & (letters[:, state] == 0)
            letters[chosen, state] = letter
            targets[chosen, state] = target[chosen]
    return letters.ravel(), targets.ravel()


def ranked(letters: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The order of all cells by their whole audits, and pointers over 1, 2, 4, ... letters."""
    ranks, pointers = letters, [targets]
    while (letters[pointers[-1]] > 0).any():
        joined = ranks * (ranks.max() + 1) + ranks[pointers[-1]]
        ranks = np.unique(joined, return_inverse=True)[1]
        pointers.append(pointers[-1][pointers[-1]])
    return ranks, pointers


def spelled(starts: np.ndarray, letters: np.ndarray, pointers: list[np.ndarray]) -> list[str]:
    """The audits that begin in the cells ``starts``."""
    cells, owner, place = starts, np.arange(len(starts)), np.zeros(len(starts), dtype=np.int64)
    for i, pointer in enumerate(pointers):
        cells = np.concatenate([cells, pointer[cells]])
        owner, place = np.tile(owner, 2), np.concatenate([place, place + (1 << i)])
        more = letters[cells] > 0
        cells, owner, place = cells[more], owner[more], place[more]
    order = np.lexsort((place, owner))
    text = LETTERS[letters[cells[order]]].tobytes().decode()
    bounds = np.searchsorted(owner[order], np.arange(len(starts) + 1)).tolist()
    return [text[a:b] for a, b in zip(bounds, bounds[1:])]


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, bounds in whole_groups(batches, ["conv_id"]):
        column = lambda name: table.column(name).combine_chunks()
        first, ends = bounds[:-1], bounds[1:] + np.arange(len(bounds) - 1)
        conversation = np.repeat(np.arange(len(first)), np.diff(bounds))
        total = lambda marks: np.add.reduceat(marks.astype(np.int64), first)

        known = column("turn").is_valid().to_numpy(False)
        turn = pc.fill_null(column("turn"), 0).to_numpy()
        same = (conversation[1:] == conversation[:-1]) & known[1:]
        other = known.copy()
        other[1:] &= ~(same & known[:-1] & (turn[1:] == turn[:-1]))
        high = np.maximum.reduceat(np.where(known, turn, -NEVER), first)
        low = np.minimum.reduceat(np.where(known, turn, NEVER), first)
        gaps = np.where(total(known) > 0, high - low + 1 - total(other), 0)

        said = column("said").dictionary_encode().indices.to_numpy().astype(np.int64)
        again = np.ones(table.num_rows, dtype=bool)
        again[np.unique(conversation * (said.max() + 1) + said, return_index=True)[1]] = False
        blank = column("blank").to_numpy(False)
        duplicate = again & ~blank
        cut_off = column("truncated").to_numpy(False) & ~blank & ~duplicate

        roles = column("initial").to_numpy()
        pair = roles[:-1] * 256 + roles[1:]
        wrong = np.zeros(table.num_rows, dtype=bool)
        wrong[1:] = (conversation[1:] == conversation[:-1]) & ~np.isin(pair, [115 * 256 + 117, 117 * 256 + 97, 97 * 256 + 117])

        closed = lambda values: np.insert(values, bounds[1:], 0)
        rows = closed(roles), closed(blank | duplicate), closed(cut_off)
        costs = cheapest_rests(*(r.tolist() for r in rows), set(ends.tolist()))
        letters, targets = first_edits(costs, *rows, ends)
        ranks, pointers = ranked(letters, targets)
        begin = (first + np.arange(len(first)))[:, None] * 5 + np.array(BEGINNINGS)
        cost = costs.ravel()[begin].min(axis=1)
        open_ranks = np.where(costs.ravel()[begin] == cost[:, None], ranks[begin], NEVER)
        starts = begin[np.arange(len(first)), open_ranks.argmin(axis=1)]
        yield pa.RecordBatch.from_arrays(
            [
                column("conv_id").take(pa.array(first)),
                *map(pa.array, (gaps, total(blank), total(duplicate), total(cut_off), total(wrong), cost)),
                pa.array(spelled(starts, letters, pointers), pa.string()),
            ],
            [c.split()[0] for c in AUDITS.split(", ")],
        )


def _in_order(turns: DataFrame, *first: str | Column) -> DataFrame:
    """Whole conversations by turn, turns without a number first, ties by role and text."""
    order = [*first, F.asc_nulls_first("turn"), "role", "text"]
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def _plain(turns: DataFrame) -> DataFrame:
    return turns.select(
        F.coalesce(turns["conv_id"].cast("long"), F.lit(tables.NO_ID)).alias("conv_id"),
        turns["turn"].cast("long").alias("turn"),
        F.coalesce(turns["role"].cast("string"), F.lit("")).alias("role"),
        F.coalesce(turns["text"].cast("string"), F.lit("")).alias("text"),
    )


def audits(turns: DataFrame) -> DataFrame:
    """Per conversation the faults found, and the ``cost`` and ``audit`` of its cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. ``gaps``
    counts turn numbers missing between the least and the greatest. Of each turn the first fault
    counts: ``blank`` without any visible character, ``duplicate`` if role and text came earlier,
    ``truncated`` if the last visible character ends no sentence. ``illegal`` counts neighbours whose
    roles cannot follow each other. Blank and duplicate turns are always deleted.

    Null roles and texts count as empty, rows without ``conv_id`` as one conversation.
    """
    said = F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text").cast("binary")))
    marked = _in_order(_plain(turns)).select(
        "conv_id",
        "turn",
        F.when(F.col("role").rlike("^[sua]"), F.ascii("role")).otherwise(F.lit(0)).cast("long").alias("initial"),
        said.alias("said"),
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("truncated"),
    )
    return marked.mapInArrow(_audited, AUDITS).withColumn("conv_id", tables.original_id("conv_id"))


def _applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns; every conversation begins with a row that holds its audit."""
    conversation, letters, due = None, iter(()), "user"

    def inserted() -> Iterator[tuple]:
        """Empty turns up to the next letter that takes a turn; that letter ends the last item."""
        nonlocal due
        for letter in letters:
            if letter != "I":
                yield letter
                return
            yield conversation, due, ""
            due = "assistant" if due == "user" else "user"

    for batch in chain(batches, [None]):
        rows = []
        for conv_id, role, text, audit in zip(*(c.to_pylist() for c in batch.columns)) if batch else [(None,) * 3 + ("",)]:
            if audit is not None:
                rows += inserted()
                conversation, letters, due = conv_id, iter(audit), "user"
                continue
            *new, letter = inserted()
            rows += new
            if letter == "D":
                continue
            role = role if letter == "K" else due
            rows.append((conversation, role, text))
            due = "assistant" if role.startswith("u") else "user"
        if rows:
            kinds = [("conv_id", pa.int64()), ("role", pa.string()), ("text", pa.string())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(zip(*rows), kinds)], [n for n, _ in kinds])


def repaired(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns (``conv_id``, ``role``, ``text``) that remain after applying ``audits``.

    ``audits`` must come from the same ``turns``. All turns of a conversation follow each other in
    order within one partition. Conversations whose turns all went have no rows.
    """
    plain = _plain(turns).withColumn("audit", F.lit(None).cast("string"))
    heads = audits.select(F.coalesce("conv_id", F.lit(tables.NO_ID)).alias("conv_id"), "audit")
    ordered = _in_order(plain.unionByName(heads, allowMissingColumns=True), F.col("audit").isNull())
    return (
        ordered.select("conv_id", "role", "text", "audit")
        .mapInArrow(_applied, "conv_id long, role string, text string")
        .withColumn("conv_id", tables.original_id("conv_id"))
    )
