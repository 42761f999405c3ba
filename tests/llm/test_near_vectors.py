"""Groups of near vectors against all cosines."""

import numpy as np
import pytest

from tripmeter.llm import near_vectors


def all_pairs(vectors: dict) -> dict:
    """Number of links and least connected id of every vector, by comparing all."""
    usable = {}
    for i, v in vectors.items():
        values = np.array([np.nan if x is None else x for x in v or []], dtype=float)
        if len(values) and np.isfinite(values).all() and values.any():
            usable[i] = values / np.linalg.norm(values)
    near = lambda a, b: len(usable[a]) == len(usable[b]) and usable[a] @ usable[b] >= 0.95
    links = {i: {j for j in usable if i != j and near(i, j)} if i in usable else set() for i in vectors}
    least = {}
    for i in sorted(vectors):
        reached = [] if i in least else [i]
        while reached:
            j = reached.pop()
            if j not in least:
                least[j] = i
                reached += links[j]
    return {i: (len(links[i]), least[i], least[i] == i) for i in vectors}


@pytest.mark.parametrize("block", [8192, 16])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    chance = np.random.default_rng(block)
    vectors = {-4: None, -3: [0.0] * 24, -2: [1.0, None] * 12, -1: [float("inf")] + [1.0] * 23, -5: [], -6: [2.0], -7: [3.0], -8: [-1.0]}
    for start in range(0, 1000, 50):
        centre = chance.standard_normal(24)
        for i in range(chance.choice([1, 2, 5, 40])):
            vectors[start + i] = (centre + chance.choice([0, 0.1, 0.16]) * chance.standard_normal(24)).tolist()
    vectors |= {5000 + i: vectors[0] for i in range(30)} | {6000: [2 * x for x in vectors[50]], 6001: [1e150 * x for x in vectors[50]]}
    rows = [(i, v, 1, 2) for i, v in vectors.items()]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, row int, node int").repartition(3)
    got = near_vectors.near_vectors(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == all_pairs(vectors)
    assert len(got) == len(vectors)


def test_missing_and_repeated_ids(spark):
    rows = [(None, [1.0, 0.0]), (None, [0.0, 1.0]), (4, [1.0, 0.01]), (4, [1.0, 0.0]), (7, [0.0, -1.0]), (7, None)]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, 0, True), (0, 2, 0, True), (4, 2, 0, False), (4, 2, 0, False), (7, 0, 7, True), (7, 0, 7, True)
    ]
    assert near_vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_recall_at_the_threshold(spark):
    """Pairs of exactly the least cosine among many other vectors."""
    chance = np.random.default_rng(4)
    one = chance.standard_normal((4000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other = chance.standard_normal(one.shape)
    other -= (other * one).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    near = 0.9501 * one + np.sqrt(1 - 0.9501**2) * other
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([one, near]))]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert found.where("n_links = 1").count() > 0.99 * len(rows)
    assert found.where("n_links > 1").isEmpty()
