"""Mixing: target shares are met, and the choice can be repeated."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reqlens.llm import mixing

SCHEMA = "doc_id long, source string, lang string, n_tokens long, weight string, ratio string, tokens string, value string"


def frame(spark, rows):
    return spark.createDataFrame([(*r, "a", "b", "c", "d") for r in rows], SCHEMA)


def test_target_shares_are_met(spark):
    rows = [(i, "web" if i % 3 else "books", (None, "en", "de", "en")[i % 4], 10 + i % 7) for i in range(6000)]
    goals = spark.createDataFrame([("web", 0.5), ("books", 0.5)], "value string, share double")
    mixed = mixing.mix(frame(spark, rows), ["source", "lang"], exponent=0.0, targets={"source": goals}).toPandas()
    assert len(mixed) == len(rows)
    assert mixed.probability.between(0, 1).all() and mixed.probability.max() == 1
    expected = (mixed.n_tokens * mixed.probability).groupby([mixed.source]).sum()
    assert expected["web"] / expected.sum() == pytest.approx(0.5, abs=1e-4)
    by_lang = (mixed.n_tokens * mixed.probability).groupby(mixed.lang.fillna("none")).sum() / expected.sum()
    assert by_lang.tolist() == pytest.approx([1 / 3] * 3, abs=1e-4)
    drawn = mixed[mixed.sampled].groupby("source").n_tokens.sum()
    assert drawn["web"] / drawn.sum() == pytest.approx(0.5, abs=0.03)


def test_a_scarce_combination_takes_nothing_from_the_others(spark):
    rows = [(i, f"s{i % 3}", "en", 50 + i % 7) for i in range(6000)]
    rare = [(9000, "rare", "xx", 10)]
    before, after = (mixing.mix(frame(spark, r), ["source", "lang"], budget=1.0).toPandas() for r in (rows, rows + rare))
    kept = [(m.n_tokens * m.sampled).sum() / m.n_tokens.sum() for m in (before, after)]
    assert kept[0] > 0.98 and kept[1] > 0.95
    mix = (after.n_tokens * after.copies).groupby(after.source).sum()
    goal = after.groupby("source").n_tokens.sum() ** 0.8
    assert (mix / mix.sum())["s0"] == pytest.approx((goal / goal.sum())["s0"], abs=0.02)
    assert after.copies[after.source == "rare"].item() > 1 and after.probability.max() == 1


def test_repeated_rows_and_documents_without_tokens(spark):
    rows = [(1, "a", "en", 5), (1, "a", "en", 5), (2, "b", None, 0), (3, None, "en", None), (4, "a", "en", 0)]
    docs = frame(spark, rows)
    first, second = (sorted((r.doc_id, r.probability, r.sampled) for r in mixing.mix(docs, ["source", "lang"]).collect())
                     for _ in range(2))
    assert first == second == [(1, 1.0, True), (1, 1.0, True), (2, 0.0, False), (3, 0.0, False), (4, 1.0, True)]


def test_empty_table(spark):
    assert mixing.mix(frame(spark, []), ["source", "lang"]).collect() == []


def test_words_of_texts(spark):
    texts = spark.createDataFrame([(None,), ("",), (" one\ttwo\n",), ("a | b",)], "text string")
    assert [r[0] for r in texts.select(mixing.token_count(F.col("text"))).collect()] == [0, 0, 2, 3]


def test_topics_follow_words_and_cover_odd_texts(spark):
    words = {"sea": "ship harbour sail anchor tide".split(), "bread": "flour oven yeast dough crust".split()}
    texts = [(f"{kind}{i}", " ".join(w for j, w in enumerate(found) if j != i % 5)) for kind, found in words.items() for i in range(40)]
    docs = spark.createDataFrame([*texts, ("null", None), ("empty", ""), ("sea0", texts[0][1])], "id string, text string")
    rows = mixing.with_topics(docs.withColumn("topic", F.lit("old")), topics=2).collect()
    topics = {kind: {r.topic for r in rows if r.id.startswith(kind)} for kind in words}
    assert len(rows) == 83 and all(len(t) == 1 for t in topics.values()) and topics["sea"] != topics["bread"]
    assert len({r.topic for r in rows if not r.text}) == 1
    assert mixing.with_topics(docs.limit(0)).collect() == []


def test_contradicting_targets_are_reported(spark):
    cells = spark.createDataFrame([("a", "x", 10), ("b", "y", 10)], "source string, lang string, tokens long")
    shares = {"source": [("a", 0.5), ("b", 0.5)], "lang": [("x", 0.9), ("y", 0.1)]}
    targets = {c: spark.createDataFrame(rows, "value string, share double") for c, rows in shares.items()}
    with pytest.warns(UserWarning, match="can't all be met"):
        mixing.rake(cells, targets)
