"""Exact duplicates: documents that are equal but for white space."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqlens.llm.storage import saved

#: Runs that meet in one merge, as a power of two.
FAN_IN_BITS = 4


def _merged(runs: DataFrame) -> DataFrame:
    """One row per digest and run: the row that stays so far, and how many rows it stands for.

    The best row is a minimum over (-length, id) pairs, for which Spark sorts the rows of a run by digest
    and merges them in that order.
    """
    return runs.groupBy("digest", "check", "run").agg(F.min("best").alias("best"), F.sum("size").alias("size"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are identical once ASCII white space is deleted, and choose the one to keep.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``, the digest of the text without white space. The longest original text stays, of
    equally long ones the smallest id. Null and blank texts are equal to the empty text. Rows that repeat
    an id and its text are counted one by one, and all are marked as kept if the id is. An empty table
    gives an empty result; further columns of ``docs`` are ignored.

    Every input partition is a run of digests. Each round merges runs whose numbers agree but for the last
    ``FAN_IN_BITS`` bits, so a digest reaches a merge at most 16 times, even if a third of all
    documents share it, and the digests of a round are spread over all tasks. Equality is verified by a
    second, independent hash and the length beside the SHA-256 digest.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.length(text).alias("points"),
                       F.regexp_replace(text, r"[\x20\x09-\x0D]+", "").alias("bare"))
    rows = saved(rows.select("doc_id", "points", F.sha2("bare", 256).alias("digest"),
                             F.struct(F.xxhash64("bare").alias("hash"), F.octet_length("bare").alias("n")).alias("check"),
                             F.spark_partition_id().alias("run")), "digests")
    last = rows.agg(F.max("run")).first()[0] or 0
    runs = _merged(rows.select("digest", "check", "run", F.lit(1).cast("long").alias("size"),
                               F.struct((-F.col("points")).alias("order"), "doc_id").alias("best")))
    while last:
        last >>= FAN_IN_BITS
        runs = _merged(runs.withColumn("run", F.shiftright("run", FAN_IN_BITS)))
    groups = runs.select("digest", "check", F.col("best.doc_id").alias("keep_id"), F.col("size").alias("group_size"))
    joined = rows.select("doc_id", "digest", "check").join(groups, ["digest", "check"])
    return joined.select("doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"),
                         F.col("digest").alias("text_sha256"))
