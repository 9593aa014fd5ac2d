"""Near-duplicate documents by fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqlens.llm.components import connected_components
from reqlens.llm.storage import saved

BITS = 64
SEED = 42
#: Fingerprints under one index key that are compared pair by pair; fuller keys take the path of ``_crowded``.
PAIRWISE_LIMIT = 64


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of one UTF-8 text, as a signed integer.

    Letters A-Z are lower-cased and words are split at ASCII white space. Each run of ``shingle_words``
    words, joined by spaces, is hashed; a bit is 1 if more than half of the hashes have it. A text with
    fewer words is one shingle; one without words (or null) has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle_words, len(words)) - 1:]
    first = np.concatenate(([0], ends[:len(last) - 1] + 1))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], SEED) for i, j in zip(first.tolist(), last.tolist())], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed integer) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            bits = pa.array([fingerprint(t, shingle_words) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), bits], ["doc_id", "bits"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, bits long")


def _flipped(i: int) -> Column:
    """``bits`` with bit ``i`` changed."""
    return F.col("bits").bitwiseXOR(F.lit((1 << i) - ((1 << BITS) if i == BITS - 1 else 0)))


def _variants(bits: DataFrame) -> DataFrame:
    """Index rows ``key, bits``: each half of a fingerprint with one of its bits left out.

    Of two fingerprints that differ by two bits at most, one half differs by one bit at most, so they share
    the key that leaves out this bit. A key holds the other bits of the half and says which bit is missing.
    """
    width = BITS // 2
    halves = (F.col("bits").bitwiseAND((1 << width) - 1), F.shiftrightunsigned("bits", width))
    keys = [half.bitwiseAND(~(1 << i)).bitwiseOR(F.lit((s * width + i) << width))
            for s, half in enumerate(halves) for i in range(width)]
    return bits.select(F.explode(F.array(*keys)).alias("key"), "bits")


def _crowded_links(bits: DataFrame, max_bits: int) -> DataFrame:
    """Links among the fingerprints of crowded keys, in work proportional to their number.

    Within one bit: each looks up its 64 neighbours. Within two: two fingerprints are that close exactly if
    some value is at most one bit away from both. So each is listed under the 65 values around it, and all
    that meet under a value, 65 at most, are linked to the smallest of them.
    """
    around = bits.select("bits", F.explode(F.array("bits", *map(_flipped, range(BITS)))).alias("value"))
    if max_bits == 1:
        return around.join(bits.toDF("other").hint("merge"), F.col("value") == F.col("other")).where("bits != other").select(
            "bits", "other")
    met = around.selectExpr("bits", "min(bits) OVER (PARTITION BY value) AS other")
    return met.where("bits != other")


def links(bits: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs of distinct fingerprints that connect all those ``max_bits`` (1 or 2) or fewer bits apart.

    Pairs further apart are never returned. Of the fingerprints under a crowded key, only as many pairs as
    connect them are.

    The index has 64 rows for each fingerprint, which Spark's size estimates don't foresee. So its joins are
    sort-merge joins by hint; otherwise a table thought to be small would be gathered in the driver.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    # Fingerprints are small but multiply: as many tasks as any shuffle has make the index, however few they fill.
    bits = bits.repartition(int(bits.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    index = _variants(bits)
    shared = index.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = saved(index.join(shared.hint("merge"), "key"), "fingerprint-index")
    few = members.where(F.col("n") <= PAIRWISE_LIMIT).select("key", "bits")
    pairs = few.join(few.toDF("key", "other").hint("merge"), "key").where("bits < other").select("bits", "other")
    verified = pairs.where(F.bit_count(F.col("bits").bitwiseXOR(F.col("other"))) <= max_bits)
    many = members.where(F.col("n") > PAIRWISE_LIMIT).select("bits").distinct()
    return verified.union(_crowded_links(many, max_bits)).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of ``max_bits`` or fewer bits.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id of the group. Equal fingerprints are indexed once, however many documents share them.
    Null, empty and blank texts have fingerprint 0 and form a group like any other. Repeated rows stay
    repeated; a null id is never the smallest unless its group has no other. An empty table gives an empty
    result, and further columns of ``docs`` are ignored.
    """
    found = saved(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = found.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    labels = connected_components(links(distinct.select("bits"), max_bits))
    labelled = distinct.join(labels.withColumnRenamed("node", "bits").hint("merge"), "bits", "left")
    labelled = labelled.select("bits", "first_id", F.coalesce("component", "bits").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = labelled.join(smallest.hint("merge"), "component").select("bits", "component_id")
    return found.join(groups.hint("merge"), "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
