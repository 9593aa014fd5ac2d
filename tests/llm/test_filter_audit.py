"""The filter audit against filters that are applied one after the other."""

from __future__ import annotations

import os
from itertools import permutations

from reqlens.llm import filter_audit
from tests.llm.inputs import CLASHING


def brute_force(docs, labels):
    """Result rows from (doc_id, text, lang) and (doc_id, quality, toxic)."""
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, t in labels if t == 1}
    first = {}
    for i, text, _ in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    parts = {}
    for i, text, lang in docs:
        text = text or ""
        words = text.encode().split()
        fails = {c for c, failed in zip("ABCDE", (
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
            any(c in "#$%&*|" for c in text), i is not None and first[text] < i)) if failed}
        parts.setdefault(lang or "", []).append((i, fails))
    found, total = {}, {}
    for part, rows in parts.items():
        for order in permutations("ABCDE"):
            left = rows
            for step, c in enumerate(order, 1):
                removed = [i for i, fails in left if c in fails]
                left = [r for r in left if c not in r[1]]
                found[part, "".join(order), step] = (
                    len(left), len(removed), sum(c in f for _, f in rows) - len(removed), sum(f == {c} for _, f in rows),
                    sum(i in good for i in removed), sum(i in toxic for i in removed))
                total[part, c] = total.get((part, c), 0) + len(removed)
    return {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def result(df):
    rows = df.collect()
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_odd_documents_equal_filters_applied_in_turn(spark):
    long = " ".join(f"w{i}" for i in range(120))
    texts = [None, "", " ", long, long, long + " A#", "SHOUT " * 150, "a " * 200, "ÄÖÜ x|y", long.upper(), "  no space", "x" * 100_000]
    rows = [(i, t, (None, "en", "", "de")[i % 4]) for i, t in enumerate(texts)] + [(None, long, "en"), (4, long, "en"), (4, long, "en")]
    labels = [(0, 1, 1), (4, 1, 0), (5, None, 1), (6, 0, None), (7, 1, 1), (99, 1, 1)]
    schema = "doc_id long, text string, lang string, " + ", ".join(f"{name} string" for name in CLASHING)
    docs = spark.createDataFrame([(*r, *CLASHING) for r in rows], schema)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    assert result(filter_audit.audit_documents(docs, marks)) == brute_force(rows, labels)


def test_sample_documents(spark):
    for scale in ("sf0.001", "odd"):
        folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
        docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
        expected = brute_force([tuple(r) for r in docs.select("doc_id", "text", "lang").collect()],
                               [tuple(r) for r in labels.select("doc_id", "quality", "toxic").collect()])
        assert result(filter_audit.audit_documents(docs, labels)) == expected


def test_neighbour_swaps_visit_every_order():
    for n in range(1, 6):
        order, seen = list(range(n)), {tuple(range(n))}
        for place in filter_audit.neighbour_swaps(n):
            order[place], order[place + 1] = order[place + 1], order[place]
            seen.add(tuple(order))
        assert seen == set(permutations(range(n)))


def test_empty_tables(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert filter_audit.audit_documents(docs, labels).collect() == []
