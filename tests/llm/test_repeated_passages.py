"""Repeated passages against a brute-force search over all windows."""

import random

import pytest

from tests.llm.rows import ODD, documents
from tripmeter.llm import repeated_passages


def brute_force(texts: dict, length: int) -> dict:
    seen, kept = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if window in seen:
                gone[start : start + length] = b"\1" * length
            seen.add(window)
        runs = sum(1 for a, b in zip(b"\0" + bytes(gone), bytes(gone)) if b and not a)
        kept[i] = (len(data), runs, bytes(b for b, g in zip(data, gone) if not g))
    return kept


def made_up_texts(seed: int) -> dict:
    """Random words with shared passages of several lengths, edited copies and long repetition."""
    chance = random.Random(seed)
    words = ["".join(chance.choices("abcdeé", k=chance.randint(1, 7))) for _ in range(300)]
    text = lambda n: " ".join(chance.choices(words, k=n))
    passages = [text(n) for n in (10, 25, 40, 120)]
    texts = dict(ODD)
    for i in range(10, 60):
        texts[i] = " ".join([text(chance.randint(0, 60)), chance.choice(passages), text(chance.randint(0, 30))])
    for i in range(60, 80):
        copy = texts[chance.randint(10, 59)].split(" ")
        copy[chance.randrange(len(copy))] = "edit"
        texts[i] = " ".join(copy)
    return texts | {80: texts[10], 81: "la " * 400, 82: "so la " + "la " * 300}


@pytest.mark.parametrize("most_contexts", [50_000, 2])
def test_equals_brute_force(spark, monkeypatch, most_contexts):
    monkeypatch.setattr(repeated_passages.repeated_spans, "__defaults__", (100, most_contexts))
    texts = made_up_texts(most_contexts)
    rows = repeated_passages.without_repeats(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_spans, bytes(r.kept)) for r in rows} == brute_force(texts, 100)


def test_rows_listed_twice_keep_their_text(spark):
    docs = documents(spark, {1: "one two three " * 5 + "x" * 90})
    rows = repeated_passages.without_repeats(docs.union(docs)).collect()
    assert [r.n_spans for r in rows] == [0, 0]


def test_rows_without_id_are_documents_of_their_own(spark):
    passage = "".join(chr(97 + i * i % 23) + str(i) for i in range(60))
    texts = ["short", "before " * 3 + passage, "y" + passage + " after", "z" * 90]
    docs = spark.createDataFrame([(None, t) for t in texts] + [(7, passage)], "doc_id long, text string")
    rows = repeated_passages.without_repeats(docs.repartition(3)).collect()
    left = sorted(bytes(r.kept).decode() for r in rows)
    first, second = [texts[1], "y after"], ["before " * 3, texts[2]]
    assert left in [sorted([texts[0], *both, texts[3], ""]) for both in (first, second)]


def test_empty_table(spark):
    assert repeated_passages.without_repeats(documents(spark, {1: "a"}).limit(0)).count() == 0
