"""Stages of the corpus pipeline on rows without an id and rows listed twice."""

import collections
import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string"


def texts_left(kept) -> dict:
    return dict(collections.Counter((r.doc_id, r.text) for r in kept.collect()))


def test_duplicate_stages_keep_one_row_of_each_group(spark):
    words = [f"w{i}" for i in range(60)]
    long, near, other = " ".join(words), " ".join([*words[:-1], "end"]), " ".join(reversed(words))
    rows = [(1, long), (1, long), (None, long), (None, near), (None, other), (None, other), (2, "b"), (2, "c")]
    docs = spark.createDataFrame([(*r, "s") for r in rows], SCHEMA).repartition(3)
    exact = corpus_pipeline.drop_exact_duplicates(spark, docs, "")
    assert exact.columns == docs.columns
    assert texts_left(exact) == {(1, long): 1, (None, near): 1, (None, other): 1, (2, "b"): 1, (2, "c"): 1}
    left = texts_left(corpus_pipeline.drop_near_duplicates(spark, docs, ""))
    group = {k: n for k, n in left.items() if k[1] in (long, near)}
    assert list(group.values()) == [1] and next(iter(group))[0] is None
    assert {k: n for k, n in left.items() if k not in group} == {(None, other): 1, (2, "b"): 1, (2, "c"): 1}


def test_mix_keeps_columns_of_any_name(spark):
    names = ["size", "target", "copies", "_class", "_rank", "others"]
    rows = [(i, "some words " * (i % 7), "ab"[i % 2], *[i + 99] * len(names)) for i in range(200)]
    docs = spark.createDataFrame(rows, f"{SCHEMA}, {', '.join(f'{name} int' for name in names)}")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    assert {tuple(r) for r in mixed.collect()} <= set(rows)
    assert mixed.count() > 200


def test_toxic_rows_without_id_go(spark, scratch):
    # Insults are replaced by one harmless word; labels are made up for the test.
    chance = random.Random(8)
    clean = lambda: " ".join(chance.choices(["one", "two", "three", "four", "five"], k=20))
    toxic = lambda: clean() + " grumbly" * 5 + " " + clean()
    rows = [(i, toxic() if i % 3 == 0 else clean()) for i in range(400)] + [(None, toxic()), (None, clean())]
    docs = spark.createDataFrame([(*r, "s") for r in rows], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)], "doc_id long, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    left = corpus_pipeline.drop_toxic(spark, docs, scratch).where("doc_id is null").collect()
    assert [r.text for r in left] == [rows[-1][1]]
