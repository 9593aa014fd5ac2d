"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from reqlens.llm import embedding_dedup
from reqlens.llm.embedding_dedup import near_duplicates
from tests.llm.inputs import smallest_reachable

SCHEMA = "vec_id long, embedding array<double>, id string, vector string, component string, node string"


def frame(spark, rows):
    return spark.createDataFrame([(i, v, "a", "b", "c", "d") for i, v in rows], SCHEMA)


def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 16)
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((150, 24))
    vectors = [*centres, *(c + 0.03 * rng.standard_normal(24) for c in centres[:60]),
               *(centres[0] * s + 0.02 * rng.standard_normal(24) for s in rng.uniform(1, 2, 90))]
    x = np.array(vectors)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95) & ~np.eye(len(x), dtype=bool)
    group = smallest_reachable(range(len(x)), np.argwhere(near).tolist())
    found = near_duplicates(frame(spark, [(i, v.tolist()) for i, v in enumerate(x)])).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {
        i: (int(near[i].sum()), group[i], i == group[i]) for i in group}


@pytest.mark.parametrize("size", [1000, 4000])
def test_pairs_in_a_dense_topic_are_found(spark, size):
    rng = np.random.default_rng(size)

    def unit(x):
        return x / np.linalg.norm(x, axis=-1, keepdims=True)

    topic = unit(np.sqrt(0.7) * unit(rng.standard_normal(64)) + np.sqrt(0.3) * unit(rng.standard_normal((size // 6, 64))))
    pairs = unit(topic + 0.31 * unit(rng.standard_normal(topic.shape)))
    x = np.vstack([topic, pairs, unit(rng.standard_normal((size - 2 * len(topic), 64))), np.repeat(topic[:1], 50, axis=0)])
    near = (x @ x.T >= 0.95) & ~np.eye(len(x), dtype=bool)
    found = near_duplicates(frame(spark, [(i, v.tolist()) for i, v in enumerate(x)]), passes=4, window=4).collect()
    right = sum(r.n_links == near[r.vec_id].sum() for r in found if near[r.vec_id].any())
    assert right >= 0.99 * near.any(axis=1).sum()


def test_vectors_without_direction_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, [0.0, 0.0]), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [None, 1.0]), (6, []), (7, [1.0, 1.0]),
            (8, [1e300, 1e300]), (9, [1e-300, 1e-300]), (9, [1e-300, 1e-300]), (10, [1.0, 1.0, 0.0])]
    found = near_duplicates(frame(spark, rows)).collect()
    alone = {(i, 0, i, True) for i in (1, 2, 3, 4, 5, 6, 10)}
    assert {tuple(r) for r in found} == alone | {(7, 2, 7, True), (8, 2, 7, False), (9, 2, 7, False)}
    assert len(found) == len(rows)


def test_empty_table(spark):
    assert near_duplicates(frame(spark, [])).collect() == []
