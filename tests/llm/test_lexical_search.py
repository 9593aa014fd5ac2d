"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import gc
import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from reqlens.llm import lexical_search
from tests.llm.inputs import documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def brute_force(docs, queries, k):
    counted = [(i, Counter(WORD.findall((t or "").translate(LOWER)))) for i, t in docs]
    n_docs = sum(bool(tf) for _, tf in counted)
    n_terms = sum(tf.total() for _, tf in counted)
    df = Counter(t for _, tf in counted for t in tf)
    found = set()
    for q, text in set(queries):
        wanted = set(WORD.findall((text or "").translate(LOWER)))
        scored = []
        for i, tf in counted:
            if i is not None and tf:
                m = 50 + 50 * tf.total() * n_docs // n_terms
                score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 20 * m))
                            for t in wanted & tf.keys())
                scored += [(-score, i)] if score > 0 else []
        found |= {(q, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)}
    return found


def result(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


def test_odd_texts(spark):
    texts = [None, "", " .,;", "The cat", "the CAT the cat", "naïve café Ünder", "ÜNDER", "x1y2 x1y2", "日本 語", "cat\x7fdog\x00bird",
             "the " * 30_000 + "zebra", "the cat", "the cat"]
    docs = [*enumerate(texts), (None, "cat cat zebra")]
    queries = [(1, "THE cat"), (1, "THE cat"), (2, None), (3, "!?"), (4, "Ünder naïve 日本"), (5, "dog zebra unknown"), (None, "x1y2")]
    frame = spark.createDataFrame([(*q, "a", "b") for q in queries], "item_id long, text string, score string, rank string")
    for k in (1, 3, 50):
        assert result(lexical_search.search(documents(spark, docs), frame, k)) == brute_force(docs, queries, k)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_sample_tables_in_small_blocks(spark, monkeypatch, scale):
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK", 25)
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    docs, items = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "benchmark"))
    expected = brute_force([tuple(r) for r in docs.select("doc_id", "text").collect()], [tuple(r) for r in items.collect()], 50)
    assert result(lexical_search.search(docs, items)) == expected


def test_nodes_far_from_a_query_are_left_out(spark, monkeypatch):
    compared = []
    compare = lexical_search.Search._compare
    monkeypatch.setattr(lexical_search.Search, "_compare", lambda s, ids, *rest: compared.append(len(ids)) or compare(s, ids, *rest))
    queries = np.repeat(np.eye(2), 8, axis=0)
    search = lexical_search.Search(queries, np.array([10, 20]), 640, 640, 5, np.zeros(16))
    words = np.repeat([0, 1], 320)
    search.add(np.arange(640), np.ones(640, int), np.arange(640), words, np.ones(640, int))
    assert sum(compared) == 640  # each half of the documents meets only the queries that share its word
    query, ids, _ = search.best()
    assert ids[np.argsort(query, kind="stable")].reshape(16, 5).tolist() == [list(range(5))] * 8 + [list(range(320, 325))] * 8


def test_empty_tables(spark):
    queries = spark.createDataFrame([(1, "cat")], "item_id long, text string")
    assert lexical_search.search(documents(spark, []), queries).collect() == []
    assert lexical_search.search(documents(spark, [(1, "cat")]), queries.limit(0)).collect() == []


def test_a_searched_block_leaves_nothing_in_memory():
    search = lexical_search.Search(np.ones((20, 3)), np.array([5, 6, 7]), 200, 600, 10, np.zeros(20))
    rows, words = np.repeat(np.arange(200), 3), np.tile(np.arange(3), 200)
    gc.collect()
    gc.disable()
    try:
        search.add(np.arange(200), np.full(200, 3), rows, words, np.ones(600, np.int64))
        assert gc.collect() == 0
    finally:
        gc.enable()
    assert len(search.best()[0]) == 200
