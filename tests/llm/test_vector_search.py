"""Nearest vectors against a comparison with all vectors."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from reqlens.llm import vector_search

SCHEMA = "vec_id long, embedding array<double>, id string, vector string, score string, rank string"


def frame(spark, rows):
    return spark.createDataFrame([(i, v, "a", "b", "c", "d") for i, v in rows], SCHEMA)


def exact(rows, queries, k):
    ids, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    found = {}
    for at in np.flatnonzero(np.isin(ids, queries)):
        scores = (x * x[at]).sum(axis=1)
        order = [o for o in np.lexsort((ids, -scores.round(12))) if o != at][:k]
        found[int(ids[at])] = [(int(ids[o]), float(scores[o])) for o in order]
    return found


def result(df):
    found = {}
    for r in df.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


def recall(found, expected):
    hits = sum(len({i for i, _ in found.get(q, [])} & {i for i, _ in near}) for q, near in expected.items())
    return hits / sum(map(len, expected.values()))


@pytest.mark.parametrize("clusters", [1, 40])
def test_recall_and_scores(spark, clusters, monkeypatch):
    monkeypatch.setattr(vector_search, "VECTOR_BLOCK", 64)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 8)
    rng = np.random.default_rng(clusters)
    centres = rng.standard_normal((clusters, 25)) * (clusters > 1)
    rows = [(i, (centres[i % clusters] + 0.5 * rng.standard_normal(25)).tolist()) for i in range(3000)]
    docs = frame(spark, rows)
    expected = exact(rows, range(0, 3000, 50), 5)
    found = result(vector_search.search(docs, docs.where("vec_id % 50 = 0")))
    assert set(found) == set(expected) and all(len(near) == 5 for near in found.values())
    assert recall(found, expected) >= 0.9
    units = {i: np.array(v) / np.linalg.norm(v) for i, v in rows}
    assert all(abs(units[q] @ units[i] - s) < 1e-12 for q, near in found.items() for i, s in near)


def test_copies_and_ties(spark):
    rows = [(i, [1.0, 2.0, 0.0]) for i in range(100)] + [(100 + i, [2.0 ** i, 2.0 ** (i + 1), 0.0]) for i in range(5)]
    rows += [(200, [1.0, 0.0, 0.0]), (201, [0.0, 1.0, 0.0]), (202, [0.0, 0.0, 1.0])]
    queries = [0, 3, 50, 104, 200, 202]
    docs = frame(spark, rows + rows[:10])
    found = result(vector_search.search(docs, docs.where(F.col("vec_id").isin(queries))))
    expected = exact(rows, queries, 5)
    assert {q: [i for i, _ in near] for q, near in found.items()} == {q: [i for i, _ in near] for q, near in expected.items()}


def test_vectors_without_direction_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None), (2, [0.0, 0.0]), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [None, 1.0]), (6, []), (7, [1.0, 1.0]),
            (8, [1e300, 1e300]), (9, [1e-300, 0.0]), (10, [1.0, 1.0, 0.0]), (None, [1.0, 1.0])]
    docs = frame(spark, rows)
    found = result(vector_search.search(docs, docs))
    assert {q: [i for i, _ in near] for q, near in found.items()} == {7: [8, 9], 8: [7, 9], 9: [7, 8]}


def test_empty_tables(spark):
    one = frame(spark, [(1, [1.0])])
    assert vector_search.search(one, one).collect() == []
    assert vector_search.search(one.limit(0), one).collect() == vector_search.search(one, one.limit(0)).collect() == []


def test_traversal_follows_the_summed_distances():
    rng = np.random.default_rng(3)
    first, second = rng.random(7), rng.random(5)
    cells = list(vector_search.MultiIndex((None, None)).traverse(first, second))
    assert cells == sorted(np.ndindex(7, 5), key=lambda c: first[c[0]] + second[c[1]])


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_sample_vectors(spark, scale):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, "embeddings.parquet"))
    rows = {r.vec_id: r.embedding for r in docs.collect()
            if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)}
    rows = [(i, v) for i, v in rows.items() if len(v) == 64]
    expected = exact(rows, [i for i, _ in rows if i % 50 == 0], 5)
    assert recall(result(vector_search.search(docs, docs.where("vec_id % 50 = 0"))), expected) >= 0.9
