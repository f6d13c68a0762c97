"""Near copies among vectors against comparing all pairs. All vectors are made up for the tests."""

import math

import numpy as np
import pytest

from cardflow.llm import vector_groups
from cardflow.llm.vector_groups import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node int, n string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, 1, 0, "x") for i, v in enumerate(vectors)], SCHEMA)


def plain_groups(vectors, cosine):
    """(links, smallest index reached) per vector, by comparing all pairs."""
    usable = [v is not None and len(v) > 0 and all(x is not None and math.isfinite(x) for x in v) and any(v) for v in vectors]
    size = max(len(v) for v in vectors if v is not None)
    units = np.array([np.pad(np.float32(v), (0, size - len(v))) if ok else np.zeros(size) for v, ok in zip(vectors, usable)], dtype=float)
    units /= np.maximum(np.linalg.norm(units, axis=1, keepdims=True), 1e-300)
    near = units @ units.T >= cosine
    np.fill_diagonal(near, False)
    label = np.arange(len(vectors))
    while True:
        lower = np.minimum(label, np.where(near, label, len(vectors)).min(axis=1))
        if (lower == label).all():
            return near, label
        label = lower


def around(dice, centre, count, angle):
    """Vectors at about ``angle`` from ``centre``, of various lengths."""
    aside = dice.standard_normal((count, len(centre)))
    aside -= np.outer(aside @ centre, centre) / (centre @ centre)
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    turned = math.cos(angle) * centre / np.linalg.norm(centre) + math.sin(angle) * aside
    return (turned * dice.uniform(0.1, 9, (count, 1))).tolist()


def sample_vectors():
    dice = np.random.default_rng(3)
    vectors = dice.standard_normal((700, 32)).tolist()
    vectors += around(dice, dice.standard_normal(32), 400, 0.1)  # one dense group
    wide = dice.standard_normal(32)
    vectors += around(dice, wide, 150, 0.2) + around(dice, wide, 150, 0.33) + around(dice, wide, 60, 0.5)
    for _ in range(60):
        vectors += around(dice, dice.standard_normal(32), 4, 0.2)
    vectors += [vectors[5]] * 30 + [None, [], [0.0] * 32, [None] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31]
    return vectors


@pytest.mark.parametrize("block_rows", [vector_groups.BLOCK_ROWS, 40])
def test_links_match_comparing_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vector_groups, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(vector_groups, "LEAST_BITS", 4)
    vectors = sample_vectors()
    near, label = plain_groups(vectors, 0.9)
    found = {r.vec_id: r for r in near_vectors(frame(spark, vectors)).collect()}
    assert sorted(found) == list(range(len(vectors)))
    links = np.array([found[i].n_links for i in range(len(vectors))])
    assert (links <= near.sum(axis=1)).all()
    assert links.sum() >= 0.97 * near.sum()
    same = np.array([found[i].component_id for i in range(len(vectors))]) == label
    assert same.mean() > 0.99
    assert all(found[i].kept == (found[i].component_id == i) for i in found)


def test_dense_groups_are_counted_exactly(spark):
    dice = np.random.default_rng(8)
    vectors = around(dice, dice.standard_normal(16), 900, 0.1) + dice.standard_normal((50, 16)).tolist()
    near, label = plain_groups(vectors, 0.9)
    found = sorted(near_vectors(frame(spark, vectors)).collect())
    assert [r.n_links for r in found] == near.sum(axis=1).tolist()
    assert [r.component_id for r in found] == label.tolist()


def test_small_and_empty_tables(spark):
    assert near_vectors(frame(spark, [[1.0]]).where("false")).count() == 0
    assert [tuple(r) for r in near_vectors(frame(spark, [None])).collect()] == [(0, 0, 0, True)]
    found = sorted(tuple(r) for r in near_vectors(frame(spark, [[2.0], [-1.0], [5.0], [1.0, 0.1]])).collect())
    assert found == [(0, 2, 0, True), (1, 0, 1, True), (2, 2, 0, False), (3, 2, 0, False)]
    twice = frame(spark, [[1.0, 2.0]]).union(frame(spark, [[1.0, 2.0]]))
    assert [tuple(r) for r in near_vectors(twice).collect()] == [(0, 1, 0, True)] * 2
