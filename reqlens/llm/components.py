"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqlens.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node id that it can reach.

    ``links`` has two columns of one orderable type, whatever their names; direction, repeats, nulls and
    self-links don't matter. Returns ``node`` and ``component``, one row per node with a link to another.

    Alternates two steps until nothing changes: each node hands its larger neighbours to its smallest
    neighbour, then its smaller ones. Chains shorten by halves, so rounds grow with the logarithm of the
    longest path. Minima are aggregated before the shuffle and handed out by a join, whose skewed
    partitions adaptive execution splits; a node with very many neighbours is no bottleneck. Stored links are
    far smaller than in memory, so the join is a sort-merge join by hint and never gathers them in the driver.
    Both directions of a link come from one row, as a union would run all that is below it twice.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = saved(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(),
                  "links")
    before = _state(edges)
    while before[0]:
        edges = saved(_small_star(_large_star(edges)), "links")
        after = _state(edges)
        if after == before:
            break
        before = after
    nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.union(edges.select("v", "v").distinct())


def _state(edges: DataFrame) -> tuple:
    """Number of links and an order-free checksum of them."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Each link (u, v) with the smallest neighbour ``m`` of u, or u itself where that is smaller."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(smallest.hint("merge"), "u").select("u", "v", F.least("u", "m").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
    return _with_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    pairs = _with_smallest(edges).select(F.explode(F.array("v", "u")).alias("u"), F.col("m").alias("v"))
    return pairs.where("u != v").distinct()
