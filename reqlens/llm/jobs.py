"""Each operation over a folder of Parquet tables, with production parameters.

A job takes ``(spark, tables_dir)``, reads its whole tables and returns its full result, most often a row per document, vector or page.
Jobs that need a tokenizer read the file ``byte_bpe_50k.json`` in the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import pathlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reqlens.llm import (bpe, embedding_dedup, exact_dedup, filter_audit, language_id, lexical_search, mixing, pii,
                         secret_scan, simhash, substring_dedup, url_filter, vector_search)

#: Address rules of the page filter: host, beginning of the path, verdict.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: Tokens of the training mix for each token of the documents it is made from.
MIX_BUDGET = 1.0


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer file's content, from ``folder`` or else the one that TOKENIZER_DIR names."""
    return pathlib.Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups: fingerprints of three-word shingles that differ by two bits or fewer."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model fitted on three quarters of the labelled ones."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", language_id.held_out(F.col("doc_id")))
    model = language_id.fit(docs.where("NOT held_out"))
    return language_id.predict(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors linked by a cosine of 0.95 or more."""
    return embedding_dedup.near_duplicates(_table(spark, tables_dir, "embeddings"), threshold=0.95)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's address judged by ``URL_RULES``."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge(_table(spark, tables_dir, "pages"), rules)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that are equal but for white space, and the one of each group that stays."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again: number of tokens, digests of the ids and of the decoded text."""
    tokenizer = tokenizer_json()
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = bpe.decode(bpe.encode(docs, tokenizer), tokenizer)
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_digest(found: DataFrame, spans: str, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of the spans of ``kinds``, a digest of them, and the list of all spans."""
    base = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    named = F.transform(spans, lambda s: s["kind"])
    counts = [(F.size(named) - F.size(F.array_remove(named, k))).cast("long").alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col(spans)).alias("spans"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and the spans."""
    found = pii.find_personal_data(_table(spark, tables_dir, "documents"))
    return _span_digest(found, "spans", ("email", "ip", "card", "phone"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind and the spans."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return _span_digest(secret_scan.scan(docs), "secrets", ("assign", "access", "hex"))


def training_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document stands in a mix with tempered shares of source, language and topic."""
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", "source", "lang", mixing.text_form(F.col("text")).alias("topic"), mixing.token_count(F.col("text")).alias("n_tokens"))
    return mixing.mix(docs, ["source", "lang", "topic"], budget=MIX_BUDGET)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of 100 bytes that stood earlier are removed."""
    found = substring_dedup.remove_repeats(_table(spark, tables_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", n_removed.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, to find where a benchmark leaked into the corpus."""
    return lexical_search.search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), k=50)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five quality filters removes in every order, per language."""
    return filter_audit.audit_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    vectors = _table(spark, tables_dir, "embeddings")
    return vector_search.search(vectors, vectors.where("vec_id % 50 = 0"), k=5)
