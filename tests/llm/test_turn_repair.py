"""Conversation repair against a search through all sequences of edits."""

import hashlib
import itertools
import random
import re

from tripmeter.llm import queries, turn_repair

BETWEEN = ["", "u", "a", "ua", "au"]
FULL = {"u": "user", "a": "assistant"}


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cost, audit and repaired text, by trying every edit of every turn."""
    options = []
    for i, (role, text) in enumerate(turns):
        visible = text.strip(" \t\n\x0b\x0c\r")
        edits = [(4, "D", [])]
        if visible and (role, text) not in turns[:i]:
            extra = 0 if visible[-1] in ".!?" else 3
            edits.append((extra, "K", [(role, text)]))
            edits += [(3 + extra, "R", [(FULL[r], text)]) for r in "ua"]
        options.append(edits)
    added = [(3 * len(x), "I" * len(x), [(FULL[r], "") for r in x]) for x in BETWEEN]
    every = [added] + [part for edits in options for part in (edits, added)]
    best = None
    for choice in itertools.product(*every):
        result = [turn for _, _, new in choice for turn in new]
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in result)):
            found = (sum(c for c, _, _ in choice), "".join(a for _, a, _ in choice), result)
            best = found if best is None or found[:2] < best[:2] else best
    return best[0], best[1], "\n".join(f"{r}:{t}" for r, t in best[2])


def test_equals_search_through_all_edits(spark):
    # Chat turns made up for the test.
    chance = random.Random(3)
    texts = ["Yes.", "No!", "cut of", " ", None, "Why?\n", "Ça va.", "x" * 50_000 + "."]
    talks = {
        i: [(chance.choice(["system", "user", "user", "assistant", "tool", None]), chance.choice(texts)) for _ in range(i % 4)]
        for i in range(120)
    }
    rows = [(i, turn, role, text, 7) for i, talk in talks.items() for turn, (role, text) in enumerate(talk)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit int").repartition(5)
    ids = spark.createDataFrame([(i,) for i in talks], "conv_id long")
    got = {r.conv_id: r for r in queries.conversations_repaired(turns, ids).collect()}
    assert len(got) == len(talks)
    for i, talk in talks.items():
        cost, audit, text = cheapest([(role or "", said or "") for role, said in talk])
        assert (got[i].cost, got[i].audit) == (cost, audit), talk
        assert got[i].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_faults_are_counted(spark):
    # Chat turns made up for the test: numbers 2 to 4 are missing, number 1 comes twice.
    talk = [(None, "user", "Hi."), (1, "user", "Hi."), (1, "assistant", ""), (5, "tool", "so")]
    turns = spark.createDataFrame([(None, *t) for t in talk], "conv_id long, turn int, role string, text string")
    row = turn_repair.audits(turns).first()
    assert (row.conv_id, row.gaps, row.blank, row.duplicate, row.truncated, row.illegal) == (None, 3, 1, 1, 1, 1)
    assert turn_repair.audits(turns.limit(0)).count() == 0
    unnumbered = turns.selectExpr("conv_id", "cast(null as int) turn", "role", "text")
    assert turn_repair.audits(unnumbered).first().gaps == 0


def test_one_long_conversation(spark):
    """Two hundred thousand turns, of which every tenth answer is missing."""
    talk = spark.range(200_000).selectExpr("1 conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text")
    turns = talk.where("turn % 20 <> 19")
    audits = turn_repair.audits(turns)
    row = audits.first()
    assert (row.gaps, row.cost, row.illegal) == (9_999, 30_000, 9_999)
    assert row.audit == ("K" * 19 + "I") * 10_000
    assert turn_repair.repaired(turns, audits).where("text = ''").count() == 10_000
