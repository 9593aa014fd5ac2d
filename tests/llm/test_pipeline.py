"""The corpus pipeline on documents that are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

FIELDS = "doc_id long, text string, lang string, source string, n_chars long, component_id int, kept int"


def documents(spark):
    words = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu".split()
    rows = [(i, " ".join(words[(i * j) % 12] + str(i) for j in range(1, 40)), "en", f"s{i % 3}", 1, 0, 0) for i in range(30)]
    odd = [None, "", " \n", "123", "the  same text", "the same text", "The same text", "w " * 30_000]
    rows += [(100 + i, t, None, None, None, None, None) for i, t in enumerate(odd)]
    return spark.createDataFrame(rows + rows[:1], FIELDS)


def ids(docs):
    return {r.doc_id for r in docs.collect()}


def test_each_stage_takes_effect(spark):
    docs = documents(spark)
    docs = corpus_pipeline.identify_languages(spark, docs, "")
    assert ids(docs) == {*range(30), 104, 105, 106, 107}
    docs = corpus_pipeline.drop_exact_duplicates(spark, docs, "")
    assert ids(docs) == {*range(30), 104, 106, 107}
    docs = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert ids(docs) == {*range(30), 104, 107}
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == documents(spark).columns and 0 < mixed.count() <= docs.count()
    coded = corpus_pipeline.encode_texts(spark, docs, "").collect()
    assert len(coded) == docs.count() and all(r.lossless and r.n_tokens == len(r.token_ids) for r in coded)


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES])
def test_stages_accept_empty_tables(spark, stage):
    assert stage(spark, documents(spark).limit(0), "").count() == 0


def test_rows_that_share_an_id_are_judged_one_by_one(spark):
    rows = [(1, "one two three"), (1, "one two three"), (1, "four five six"), (2, "one  two three"), (None, "seven eight"), (None, "seven eight")]
    docs = spark.createDataFrame([(*r, None, None, None, None, None) for r in rows], FIELDS)
    for stage, kept in ((corpus_pipeline.drop_exact_duplicates, [(1, "four five six"), (2, "one  two three"), (None, "seven eight")]),
                        (corpus_pipeline.drop_near_duplicates, [(1, "four five six"), (1, "one two three"), (None, "seven eight")])):
        found = [(r.doc_id, r.text) for r in stage(spark, docs, "").collect()]
        assert sorted(found, key=str) == sorted(kept, key=str)


def test_run_applies_all_stages(spark, scratch_dir):
    documents(spark).write.parquet(f"{scratch_dir}/documents.parquet")
    found = sorted(r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).collect())
    unique = documents(spark).where(F.col("doc_id").isin(*range(30), 104, 107)).dropDuplicates(["doc_id"])
    assert unique.count() == 32
    assert found == sorted(r.doc_id for r in corpus_pipeline.mix_sources(spark, unique, "").collect())
