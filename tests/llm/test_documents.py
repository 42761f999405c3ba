"""Jobs that return one row per document, against plain Python on small odd tables."""

import collections
import hashlib
import os
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.rows import ODD, documents
from tripmeter.llm import exact_duplicates as exact
from tripmeter.llm import fingerprints, mixing, packing, repeated_lines, secret_scan, tokens, toxicity

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_duplicates(spark):
    texts = ODD | {10: "Straße", 11: "STRAßE", 12: "strasse", 13: "É", 14: "é"} | {i: "Same\n" for i in range(20, 50)}
    groups = collections.defaultdict(list)
    for i, text in texts.items():
        groups[(text or "").translate(LOWER)].append(i)
    want = {i: (max(ids), len(ids), i == max(ids), sha(key)) for key, ids in groups.items() for i in ids}
    rows = exact.exact_duplicates(*exact.split_by_age(documents(spark, texts))).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in rows} == want
    assert len(rows) == len(texts)


def test_filters_know_their_keys():
    chance = np.random.default_rng(1)
    for size in (0, 1, 2, 3, 10, 1000, 60_000):
        keys = np.unique(chance.integers(0, 2**63, size).astype(np.uint64))
        fuse = exact.build_filter(keys)
        assert exact.may_contain(keys, *fuse).all()
        others = chance.integers(2**63, 2**64, 20_000, dtype=np.uint64)
        assert exact.may_contain(others, *fuse).mean() < 0.01 or size < 10
        assert len(fuse[2]) < 1.4 * size + 1000


def test_shared_lines(spark):
    texts = ODD | {i: f"Menu \n own {i}\n\n\tmenu\nend" for i in range(10, 22)} | {30: "end\r\nx", 31: "a\n" * 200}
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    held = collections.Counter(k for t in texts.values() for k in {key(x) for x in (t or "").split("\n")} - {""})
    rows = repeated_lines.without_shared_lines(documents(spark, texts), min_documents=10).collect()
    for row in rows:
        lines = (texts[row.doc_id] or "").split("\n")
        kept = [line for line in lines if held[key(line)] < 10]
        assert (row.n_lines, row.n_dropped, row.kept) == (len(lines), len(lines) - len(kept), "\n".join(kept))
    assert len(rows) == len(texts)
    firsts = repeated_lines.without_shared_lines(documents(spark, texts), min_documents=10, keep_first=True)
    assert firsts.where("doc_id = 10").first()["kept"] == "Menu \n own 10\n\nend"


def test_shared_lines_of_rows_without_id(spark):
    texts = [f"own {i}\n" * (i % 3) + f"menu\nlast {i}" for i in range(12)]
    docs = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string").repartition(3)
    rows = repeated_lines.without_shared_lines(docs, min_documents=10).collect()
    assert sorted(r.kept for r in rows) == sorted(t.replace("menu\n", "") for t in texts)


def test_exact_duplicates_of_rows_without_id(spark):
    rows = [(None, "a"), (None, "b"), (None, "B"), (None, "c"), (5, "A"), (6, "d"), (6, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = exact.exact_duplicates(docs.where("doc_id is null"), docs.where("doc_id is not null")).collect()
    sizes = collections.Counter((r.text_sha256, r.keep_id, r.group_size) for r in found)
    assert sizes == {(sha("a"), 5, 2): 2, (sha("b"), None, 2): 2, (sha("c"), None, 1): 1, (sha("d"), 6, 2): 2}
    assert collections.Counter(r.text_sha256 for r in found if r.kept) == {sha(t): 1 for t in "abcd"}


def test_secrets(spark):
    # All credentials here are made up for the test.
    chance = random.Random(5)
    token = lambda n: "".join(chance.choices(string.ascii_letters + string.digits, k=n))
    parts = ["con", "fig", "ura", "tion", "direc", "tory", "max", "imum", "par", "size", "_"]
    words = ["".join(chance.choices(parts, k=chance.randint(2, 6))) for _ in range(100)]
    texts = ODD | {i: f"use {' '.join(chance.choices(words, k=30))} token={token(30)} 😀 password: ab" for i in range(10, 40)}
    texts[50] = "é key AKIA" + "Z9" * 9 + " and token=key:abcdefgh " + "0af3" * 8
    texts[51] = "see configuration_directory_internationalization " + (random_token := token(40))
    rows = {r.doc_id: r for r in secret_scan.secret_spans(documents(spark, texts)).collect()}
    cut = lambda i, spans: [(s["kind"], texts[i][s["start"] : s["end"]]) for s in spans]
    assert len(rows) == len(texts) and not any(rows[i].known or rows[i].random for i in ODD if i != 2)
    assert all([k for k, _ in cut(i, rows[i].known)] == ["assign"] for i in range(10, 40))
    assert cut(50, rows[50].known) == [("access", "AKIA" + "Z9" * 9), ("hex", "0af3" * 8)]
    assert cut(51, rows[51].random) == [("random", random_token)]


def test_random_keys_are_found_in_long_texts(spark):
    """A corpus whose own secrets are all hexadecimal; all keys are made up for the test."""
    chance = random.Random(6)
    parts = ["con", "fig", "ura", "tion", "direc", "tory", "max", "imum", "par", "size", "the", "ing", "and", "_"]
    word = lambda: "".join(chance.choices(parts, k=chance.randint(2, 9)))
    words = [word() for _ in range(200)]
    texts = {i: " ".join(chance.choices(words, k=60)) + " token=" + "".join(chance.choices("0123456789abcdef", k=32)) for i in range(100)}
    alphabets = [string.ascii_lowercase, string.ascii_lowercase + string.digits, string.ascii_letters + string.digits]
    keys = ["".join(chance.choices(alphabets[i % 3], k=40)) for i in range(300)]
    texts[200] = " ".join(keys)
    texts[201] = " ".join(chance.choices([w for w in words if len(w) > 19] + ["0af3" * 8], k=100_000))
    texts[202] = "é" + "x9Q/" * 250_000
    rows = {r.doc_id: r for r in secret_scan.secret_spans(documents(spark, texts)).collect()}
    found = {texts[200][s["start"] : s["end"]] for s in rows[200].random}
    assert found <= set(keys) and len(found) > 0.95 * len(keys)
    assert not any(rows[i].random for i in [*range(100), 201])
    hexadecimal = [(m.start(), m.end()) for m in re.finditer("[0-9a-f]{24,}", texts[201])]
    assert [(s["start"], s["end"]) for s in rows[201].known] == hexadecimal
    assert [(s["start"], s["end"]) for s in rows[202].random] in ([], [(1, 1_000_001)])


def test_fingerprints(spark):
    texts = ODD | {i: " ".join(f"w{(i * 7919 + k) % 10007}" for k in range(400)) for i in range(10, 20)} | {30: "same", 31: "same"}
    order = sorted(texts, reverse=True)
    rows = {r.doc_id: r for r in fingerprints.with_edits(documents(spark, texts)).collect()}
    for i, after in zip(order, order[1:] + order[:1]):
        text = texts[i] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + (texts[after] or "")[:half]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), sha(edited))
    assert rows[30].fingerprint == rows[31].fingerprint and rows[31].near_next == 1
    assert all(rows[i].near_edited > rows[i].near_next for i in range(11, 20))
    assert fingerprints.with_edits(documents(spark, {1: "a"}).limit(0)).count() == 0


def test_mix_meets_targets(spark):
    chance = random.Random(2)
    sources = [chance.choice(["a", "a", "a", "b", "c", None]) for _ in range(3000)]
    rows = [(i, "w " * chance.randint(0, 60), s) for i, s in enumerate(sources)] + [(None, None, "d"), (1, "w", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mixed(docs).collect()
    assert len(mixed) == len(rows) and all(0 <= r.copies <= 2 for r in mixed)
    taken, target = collections.Counter(), {}
    for r in mixed:
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 60 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in mixed))
    assert sorted(map(str, mixed)) == sorted(map(str, mixing.mixed(docs).collect()))


def test_packing(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ODD | {i: f"It's  a\t {i}\n <|endoftext|> test " * i for i in range(10, 60)}
    texts |= {60: "a" + " " * 2_000_000 + "b", 61: "\n" * 49_000}
    pieces = tokens.token_pieces(documents(spark, texts), path, length=100)
    ids = collections.defaultdict(bytes)
    for r in pieces.orderBy("doc_id", "piece").collect():
        assert r.start * 4 == len(ids[r.doc_id]) and 1 <= r.length <= 100
        ids[r.doc_id] += r.ids
    tokenizer = Tokenizer.from_file(path)
    whole = tokenizer.encode_batch([t or "" for t in texts.values()], add_special_tokens=False)
    assert dict(ids) == {i: np.array([*w.ids, 0], dtype="<u4").tobytes() for i, w in zip(texts, whole)}
    rows = packing.packed(pieces.drop("ids"), capacity=100, group_pieces=40).collect()
    filled = collections.defaultdict(list)
    for r in rows:
        filled[r.sequence_id].append((r.offset, r.length))
    for places in filled.values():
        ends = np.cumsum([0] + [length for _, length in sorted(places)])
        assert [at for at, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 100
    assert len(rows) == pieces.count() and len(filled) <= 1.1 * sum(r.length for r in rows) / 100 + 1


def test_lower_bounds_hold():
    chance = np.random.default_rng(4)
    for _ in range(200):
        lengths = chance.integers(1, 101, chance.integers(1, 60))
        assert packing.least_sequences(lengths, 100) <= packing.best_fit(lengths, 100)[0].max() + 1
    assert packing.least_sequences(np.array([51] * 7), 100) == 7


def test_toxicity_is_learnt(spark):
    # Insults are replaced by one harmless stem; labels are made up for the test.
    chance = random.Random(3)
    words = ["".join(chance.choices("abcdefgh", k=5)) for _ in range(200)]
    toxic = lambda: chance.choice(["grumbly", "grumbling", "grumbled", "grumblish"])
    texts, labels = dict(ODD), {}
    for i in range(100, 600):
        text = chance.choices(words, k=chance.randint(5, 150))
        labels[i] = int(i % 3 == 0)
        for _ in range(labels[i] * (1 + len(text) // 20)):
            text[chance.randrange(len(text))] = toxic()
        texts[i] = " ".join(text)
    docs = documents(spark, texts)
    table = spark.createDataFrame([*labels.items(), (7, None)], "doc_id long, toxic int")
    model = toxicity.fitted(docs, table)
    rows = model.scores(docs).select("*", toxicity.held_out(F.col("doc_id")).alias("held_out")).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id in labels]
    assert sum((r.score >= 0.5) == labels[r.doc_id] for r in held) >= 0.9 * len(held)


def test_scores_follow_the_share_of_toxic_labels(spark):
    # Texts and labels are made up for the test and say nothing about each other.
    chance = random.Random(6)
    texts = {i: " ".join(chance.choices(["one", "two", "three", "four"], k=20)) for i in range(2000)}
    table = spark.createDataFrame([(i, int(i % 10 == 0)) for i in texts], "doc_id long, toxic int")
    docs = documents(spark, texts)
    model = toxicity.fitted(docs, table, toxicity.Sample(documents_per_label=100))
    assert 0.05 < model.scores(docs).agg(F.avg("score")).first()[0] < 0.2
