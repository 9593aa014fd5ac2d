"""From raw documents to a training corpus, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that the stage before it kept. Its
result is written as Parquet and read again for the next one. All stages but the last return the columns of
their input. They accept empty tables, null and very long texts, and further columns of any name; rows with a
null id are judged by their text where that is possible and are kept otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqlens.llm import bpe, exact_dedup, jobs, language_id, mixing, simhash
from reqlens.llm.storage import saved


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose language can be told. Those without text or without a letter go."""
    judged = language_id.predict(docs, language_id.fit(docs), lang_name="_lang", score_name="_score")
    return judged.where(F.col("_lang") != language_id.UNDETERMINED).select(docs.columns)


def _with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a key of its own for each row, which sorts by id (null last) and then by place in the table."""
    return docs.withColumn("_row", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id",
                                            F.monotonically_increasing_id().alias("place")))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group that is equal but for white space: the longest, then the first.

    Rows are told apart by their place in the stored table, so rows that share an id are judged one by one.
    """
    rows = _with_row_key(docs)
    found = exact_dedup.exact_duplicates(rows, id_col="_row")
    dropped = found.where("NOT kept").select(F.col("doc_id").alias("_row"))
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first row of each group whose fingerprints are linked by two bits or fewer."""
    rows = _with_row_key(docs)
    found = simhash.near_duplicates(rows, id_col="_row", shingle_words=3, max_bits=2)
    dropped = found.where("doc_id != component_id").select(F.col("doc_id").alias("_row"))
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Thin out sources, languages and topics with more tokens than their tempered shares; keep all others whole.

    Each chosen document stands in the result once. ``jobs.training_mix`` tells how often to repeat scarce ones.
    """
    described = docs.withColumns({"_topic": mixing.text_form(F.col("text")),
                                  "_tokens": mixing.token_count(F.col("text"))})
    mixed = mixing.mix(described, ["source", "lang", "_topic"], tokens_col="_tokens", sampled_name="_sampled",
                       probability_name="_probability", copies_name="_copies", budget=jobs.MIX_BUDGET)
    return mixed.where("_sampled").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text again."""
    tokenizer = jobs.tokenizer_json()
    texts = docs.select("doc_id", "source", "lang", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    coded = bpe.decode(bpe.encode(texts, tokenizer), tokenizer)
    return coded.select("doc_id", "source", "lang", F.size("token_ids").alias("n_tokens"), "token_ids",
                        (F.sha2("decoded", 256) == F.col("digest")).alias("lossless"))


STAGES = [
    ("language identification", identify_languages),
    ("exact deduplication", drop_exact_duplicates),
    ("near deduplication", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the encoded corpus."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
