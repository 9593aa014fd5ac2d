"""Language identification: accuracy on documents that no model was fitted on."""

from __future__ import annotations

import os

from reqlens.llm import jobs, language_id
from tests.llm.inputs import documents

# Made-up sentences; each language gets variants of them.
SENTENCES = {"en": "the house is small and the children are playing with their friends in the garden",
             "de": "das haus ist klein und die kinder spielen mit ihren freunden in dem garten",
             "fr": "la maison est petite et les enfants jouent avec leurs amis dans le jardin",
             "es": "la casa es pequeña y los niños juegan con sus amigos en el jardín"}


def test_held_out_documents_are_right(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    judged = jobs.languages(spark, tables).join(truth, "doc_id").where("held_out AND lang IS NOT NULL")
    right, n = judged.selectExpr("count_if(lang = lang_pred)", "count(*)").first()
    assert n > 100
    assert right / n > 0.97


def test_related_languages_and_texts_without_letters(spark):
    rows = [(i, " ".join(s.split()[i % 5:]), lang) for lang, s in SENTENCES.items() for i in range(12)]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert sorted(map(sorted, model.families)) == [["de", "en"], ["es", "fr"]]
    odd = [(1, None), (2, ""), (3, "12 + 3 = 15 !"), (4, SENTENCES["de"]), (5, SENTENCES["de"].upper() * 2000), (4, SENTENCES["de"])]
    found = language_id.predict(documents(spark, odd), model).collect()
    assert sorted((r.doc_id, r.lang_pred) for r in found) == [(1, "und"), (2, "und"), (3, "und"), (4, "de"), (4, "de"), (5, "de")]
    assert all(0 <= r.score <= 1 for r in found)


def test_without_labels_nothing_is_told(spark):
    for rows in ([], [(1, "some text", None)], [(1, None, "en")]):
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
        found = language_id.predict(docs, language_id.fit(docs)).collect()
        assert [r.lang_pred for r in found] == ["und"] * len(rows)


def test_vectors_reach_the_driver_compressed(spark, monkeypatch):
    rows = [(i, s, lang) for lang, s in SENTENCES.items() for i in range(12)]
    docs, received = spark.createDataFrame(rows, "doc_id long, text string, lang string"), []
    collect = type(docs).toArrow
    monkeypatch.setattr(type(docs), "toArrow", lambda df: received.append(collect(df)) or received[0])
    language_id.fit(docs)
    assert received[0].num_rows == len(rows)
    assert received[0].nbytes < len(rows) * language_id.FEATURES / 4
