"""Near-duplicate groups against a brute-force comparison of all pairs of shingle sets."""

import random
import re

import pytest

from tests.llm.rows import ODD, documents
from tripmeter.llm import near_duplicates


def shingles(text: str | None) -> frozenset:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def brute_force(texts: dict) -> dict:
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in texts:
        for j in texts:
            common = len(sets[i] & sets[j])
            if i < j and common and 100 * common >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((top(i), top(j)))
                group[b] = a
    return {i: (len(sets[i]), top(i), top(i) == i) for i in texts}


def made_up_texts(seed: int) -> dict:
    """Copies of a few texts with more and more words changed, so that links form chains."""
    chance = random.Random(seed)
    word = lambda: "".join(chance.choices("abcdeÉé", k=chance.randint(1, 12)))
    texts = dict(ODD)
    for start in range(100, 1000, 100):
        base = [word() for _ in range(chance.choice([3, 5, 8, 60, 200, 400]))]
        for i in range(chance.choice([1, 2, 3, 25])):
            copy = list(base)
            for _ in range(chance.randint(0, max(1, len(base) // 40))):
                copy[chance.randrange(len(copy))] = word()
            texts[start + i] = chance.choice([" ", "\n", "  "]).join(copy)
            base = copy if chance.random() < 0.5 else base
    return texts | {5000: texts[100].upper()}


@pytest.mark.parametrize("list_block, set_block", [(4096, 1_000_000), (4, 500), (3, 60)])
def test_equals_brute_force(spark, monkeypatch, list_block, set_block):
    monkeypatch.setattr(near_duplicates, "LIST_BLOCK", list_block)
    monkeypatch.setattr(near_duplicates, "SET_BLOCK", set_block)
    texts = made_up_texts(set_block)
    rows = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == brute_force(texts)


def test_empty_table(spark):
    assert near_duplicates.near_duplicates(documents(spark, {1: "a b c"}).limit(0)).count() == 0


def test_rows_without_id_are_documents_of_their_own(spark):
    rows = [(None, "a b c"), (None, "A b c"), (None, "x y z"), (7, "x y z"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs).collect()
    groups = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0, r.kept) for r in found)
    assert groups == [(0, 0, 0, True), (0, 1, 0, False), (0, 1, 0, True), (0, 1, 7, False), (7, 1, 7, True)]
