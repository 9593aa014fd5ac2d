"""Allow and block rules over page addresses, looked up in a cascade of Bloom filters."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqlens.llm.storage import saved

#: Largest filter that is sent to the executors.
MAX_FILTER_BYTES = 256 << 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _positions(one: np.ndarray, two: np.ndarray, depth: int, hashes: int, size: int) -> Iterator[np.ndarray]:
    """The bits that keys set in a filter of ``size`` bits; other ones at each depth of the cascade."""
    turn = np.uint64(2 * depth + 1)
    start = (one.view(np.uint64) ^ (two.view(np.uint64) >> np.uint64(17))) * turn
    start = (start ^ (start >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    step = two.view(np.uint64) * turn | np.uint64(1)
    for i in range(hashes):
        at = start + np.uint64(i) * step
        yield (at ^ (at >> np.uint64(32))) % np.uint64(size)


@dataclass
class Level:
    """One Bloom filter: its bits, how many of them a key sets, and its depth in the cascade."""

    bits: np.ndarray
    hashes: int
    depth: int

    def passes(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        found = np.ones(len(one), bool)
        for at in _positions(one, two, self.depth, self.hashes, len(self.bits) * 64):
            found &= (self.bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
        return found


class Cascade(list[Level]):
    """Exact membership for all keys of the universe it was built over.

    The first level holds the listed keys; each further one holds the keys that wrongly pass the level
    before it. A key is listed if the first level that stops it has an odd index.
    """

    def contains(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        stopped = np.full(len(one), len(self))
        left = np.arange(len(one))
        for i, level in enumerate(self):
            ok = level.passes(one[left], two[left])
            stopped[left[~ok]] = i
            left = left[ok]
        return stopped % 2 == 1


def _hashes(key: Column) -> list[Column]:
    """Two independent 64-bit hashes of a key; together they stand for it."""
    return [F.xxhash64(key), F.xxhash64(F.lit("second"), key)]


def _level(keys: DataFrame, n: int, false_rate: float, depth: int) -> Level:
    """A filter over the hash pairs ``one, two`` of ``n`` keys; Spark sets the bits and sends whole words."""
    words = max(1, math.ceil(n * math.log(1 / false_rate) / math.log(2) ** 2 / 64))
    if words * 8 > MAX_FILTER_BYTES:
        raise ValueError(f"a filter of {n} keys is larger than {MAX_FILTER_BYTES} bytes: split the list by host")
    hashes = min(24, max(1, round(words * 64 / n * math.log(2))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (c.to_numpy() for c in batch.columns)
            at = np.concatenate(list(_positions(one, two, depth, hashes, words * 64)))
            yield pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(6)).astype(np.int64)),
                                              pa.array((np.uint64(1) << (at & np.uint64(63))).view(np.int64))],
                                             ["word", "bits"])

    filled = keys.select("one", "two").mapInArrow(run, "word long, bits long").groupBy("word").agg(F.bit_or("bits"))
    table = filled.toArrow()
    bits = np.zeros(words, np.uint64)
    bits[table.column(0).to_numpy()] = table.column(1).to_numpy().view(np.uint64)
    return Level(bits, hashes, depth)


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade that tells the listed keys from all others of ``universe``.

    Both have a column ``key``. Levels are added until no key of the universe is judged wrongly, so lookups
    need no join. A level's size follows the keys that it holds, which shrink from level to level.
    """
    inside = listed.select(*_hashes(F.col("key"))).toDF("one", "two").distinct()
    outside = universe.select(*_hashes(F.col("key"))).toDF("one", "two").distinct()
    inside, outside = saved(inside, "listed"), saved(outside.join(inside, ["one", "two"], "left_anti"), "unlisted")
    cascade, n, others = Cascade(), inside.count(), outside.count()
    while n:
        rate = 0.5 if cascade else min(0.5, max(1e-6, n / (2 * max(others, 1))))
        level = _level(inside, n, rate, len(cascade))
        cascade.append(level)
        wrong = saved(outside.where(_passes(level)("one", "two")), "false-positives")
        inside, outside, n, others = wrong, inside, wrong.count(), n
    return cascade


def _passes(level: Level):
    @F.pandas_udf("boolean")
    def passes(one: pd.Series, two: pd.Series) -> pd.Series:
        return pd.Series(level.passes(one.to_numpy(), two.to_numpy()))

    return passes


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both are empty if it is null or has no ``://``."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _keys(lengths: list[int]) -> Column:
    """All keys a rule may have to fit ``host`` and ``path``, longest first.

    A key is the host or a domain above it, followed by a beginning of the path as long as some rule's.
    """
    labels = F.split("host", r"\.", -1)
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths]),
                      lambda p: p.isNotNull())
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda p: F.struct(
        (-F.length(h) - F.length(p)).alias("order"), (-F.length(h)).alias("host"), F.concat(h, p).alias("key")))))
    return F.transform(F.array_sort(keys), lambda k: k["key"])


def judge(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
          default: str = "allow") -> DataFrame:
    """Judge each page by the longest rule that fits its address.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule fits its host and all
    hosts below it if the page's path starts with the rule's. Of equally long rules the one with the longer
    host wins; of rules with equal host and path, a block wins. A page that no rule fits gets ``default``.

    Returns one row per row of ``pages``: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``. Null
    addresses and those without ``://`` have empty parts. Repeated rows stay; an empty table, of pages or of
    rules, is allowed, and further columns are ignored.

    The rules are looked up in two cascades: one tells rules from all other keys of all pages, the second
    blocking rules from allowing ones.
    """
    rules = rules.select(F.concat("host", "path").alias("key"), "verdict", F.length("path").alias("n"))
    lengths = [r[0] for r in rules.where("n IS NOT NULL").select("n").distinct().sort("n").collect()]
    host, path = host_and_path(F.col(url_col))
    split = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    keyed = split.withColumn("keys", _keys(lengths) if lengths else F.array().cast("array<string>"))
    listed = build_cascade(rules, keyed.select(F.explode("keys").alias("key")))
    blocking = build_cascade(rules.where("verdict = 'block'"), rules)
    shared = pages.sparkSession.sparkContext.broadcast((listed, blocking))

    @F.pandas_udf("at int, block boolean")
    def looked_up(one: pd.Series, two: pd.Series) -> pd.DataFrame:
        sizes = one.map(len).to_numpy()
        row = np.repeat(np.arange(len(one)), sizes)
        place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        one, two = (np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int64) for x in (one, two))
        hits = np.nonzero(shared.value[0].contains(one, two))[0]
        hits = hits[np.unique(row[hits], return_index=True)[1]]
        at, block = np.zeros(len(sizes), np.int32), np.zeros(len(sizes), bool)
        at[row[hits]] = place[hits] + 1
        block[row[hits]] = shared.value[1].contains(one[hits], two[hits])
        return pd.DataFrame({"at": at, "block": block})

    hashed = [F.transform("keys", lambda k: _hashes(k)[0]), F.transform("keys", lambda k: _hashes(k)[1])]
    found = keyed.withColumn("found", looked_up(*hashed))
    return found.select("page_id", "host", "path",
                        F.when(F.col("found.at") > 0, F.try_element_at("keys", F.col("found.at"))).alias("rule"),
                        F.when(F.col("found.at") == 0, default).when(F.col("found.block"), "block")
                        .otherwise("allow").alias("verdict"))
