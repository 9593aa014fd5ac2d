"""Encoding and decoding against the tokenizers library, and as a round trip."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reqlens.llm import bpe
from reqlens.llm.jobs import tokenizer_json
from tests.llm.inputs import documents

ODD_TEXTS = [None, "", " ", "  two  spaces ", "a\n\n b\t\r\n", "don't WE'LL it's", "x<|endoftext|>y <|endoftext|>",
             "<|endoftext", "日本語 текст Ελληνικά 😀👩‍👩‍👧", "e\u0301 \u00a0 \u2003x", "१२३ ½ Ⅷ 12345678", "\x00\x01\ufffd",
             "word " * 30_000, "z" * 5000, "word", "word"]


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return tokenizer_json()


def check(docs, tokenizer: str) -> int:
    plain = Tokenizer.from_str(tokenizer)
    plain.no_truncation()
    plain.no_padding()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = bpe.decode(bpe.encode(docs, tokenizer), tokenizer).select("doc_id", "token_ids", "decoded").collect()
    for i, ids, decoded in rows:
        expected = plain.encode(texts[i], add_special_tokens=False).ids
        assert ids == expected
        assert decoded == plain.decode(expected, skip_special_tokens=False) == texts[i]
    assert {r.doc_id for r in rows} == texts.keys()
    return len(rows)


def test_odd_texts(spark, tokenizer):
    assert check(documents(spark, enumerate(ODD_TEXTS)), tokenizer) == len(ODD_TEXTS)


def test_sample_documents(spark, tokenizer):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    assert check(docs, tokenizer) == docs.count() > 0


def test_small_blocks_and_groups(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(bpe, "BLOCK_CHARS", 30)
    monkeypatch.setattr(bpe, "GROUP_BYTES", 20)
    assert check(documents(spark, enumerate(ODD_TEXTS)).coalesce(2), tokenizer) == len(ODD_TEXTS)


def test_other_columns_and_repeated_rows_stay(spark, tokenizer):
    docs = documents(spark, [(1, "a b"), (1, "a b"), (None, "a b"), (2, None)])
    coded = bpe.encode(docs, tokenizer)
    assert coded.columns == [c for c in docs.columns if c != "text"] + ["token_ids"]
    assert sorted(((r.doc_id or 0, len(r.token_ids), r.kept) for r in coded.collect())) == [
        (0, 2, "kept"), (1, 2, "kept"), (1, 2, "kept"), (2, 0, "kept")]


def test_null_ids_and_empty_tables(spark, tokenizer):
    empty = documents(spark, [])
    assert bpe.decode(bpe.encode(empty, tokenizer), tokenizer).collect() == []
    no_ids = documents(spark, [(1, "x")]).withColumn("token_ids", F.lit(None).cast("array<int>"))
    assert bpe.decode(no_ids, tokenizer).first().decoded == ""


def test_bytes_of_a_broken_character(spark, tokenizer):
    plain = Tokenizer.from_str(tokenizer)
    ids = [i for word in ("a 日", "b ") for i in plain.encode(word).ids]
    cut = spark.createDataFrame([(ids[:-3] + ids[-2:],)], "token_ids array<int>")
    assert bpe.decode(cut, tokenizer).first().decoded == plain.decode(ids[:-3] + ids[-2:], skip_special_tokens=False)


def test_the_vocabulary_stands_in_no_plan(spark, tokenizer, capsys):
    ids = spark.createDataFrame([([5, 6],)], "token_ids array<int>")
    bpe.decode(ids, tokenizer).explain(True)
    assert 0 < len(capsys.readouterr().out) < 10_000


def test_groups_of_words_share_one_tokenizer(tokenizer, monkeypatch):
    made = []
    monkeypatch.setattr(bpe, "Tokenizer", type("Counted", (), {
        "from_str": staticmethod(lambda text: made.append(text) or Tokenizer.from_str(text))}))
    bpe._tokenizer.cache_clear()
    assert bpe._tokenizer(tokenizer) is bpe._tokenizer(tokenizer)
    assert len(made) == 1
