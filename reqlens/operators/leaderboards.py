"""Leaderboards of keyed callers and anonymous buckets.

Plan shape: partial aggregation before each shuffle absorbs hot keys (one key
may hold a large share of rows), the top-k is a ``TakeOrderedAndProject``,
and details are attached only to the k rows that survive the limit. How they
are joined is left to the planner and adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqlens.functions.measures import (latency_sum, mean_latency, per_second, success_rate,
                                        success_weight, weight_sum)
from reqlens.operators.registry import owner_details
from reqlens.operators.window import (anonymous, check_k, keyed, resolve_period, sorted_small,
                                      trailing_window)

MEASURES = ["request_count", "requests_per_second", "avg_response_ms", "success_rate"]


def _sums(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        weight_sum().alias("n"),
        latency_sum().alias("latency"),
        success_weight().alias("ok"),
    )


def _finish(seconds: int) -> list:
    n = F.col("n")
    return [
        n.alias("request_count"),
        per_second(n, seconds).alias("requests_per_second"),
        mean_latency(F.col("latency"), n).alias("avg_response_ms"),
        success_rate(F.col("ok"), n).alias("success_rate"),
    ]


def group_sums(rows: DataFrame, *keys: str) -> DataFrame:
    """Additive sums per group: n (weight), latency (weighted total) and ok (2xx weight)."""
    return _sums(rows, *keys)


def merge_sums(sums: DataFrame, *keys: str) -> DataFrame:
    """Add partial sums of the same groups (for example from several time cells)."""
    return sums.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("latency").alias("latency"),
                                   F.sum("ok").alias("ok"))


def keyed_board_from_sums(sums: DataFrame, seconds: int, k: int) -> DataFrame:
    """Top-k keys from per-key sums, with rounded measures (lazy)."""
    top = sums.orderBy(F.col("n").desc(), F.col("api_key").asc()).limit(check_k(k))
    return top.select("api_key", *_finish(seconds))


def with_owners(board: DataFrame, registry: DataFrame) -> DataFrame:
    """Attach registry details to a board of keys; keys without a registry row keep NULLs."""
    out = board.join(owner_details(registry), "api_key", "left")
    return sorted_small(out.select("api_key", "name", "email", "organization", *MEASURES),
                        F.col("request_count").desc(), F.col("api_key").asc())


def keyed_board(log: DataFrame, as_of, period="hour", k: int = 10) -> DataFrame:
    """Top-k keyed callers with their measures, without registry details (lazy)."""
    p = resolve_period(period)
    rows = keyed(trailing_window(log, as_of, p))
    return keyed_board_from_sums(_sums(rows, "api_key"), p.seconds, check_k(k))


def top_users(log: DataFrame, registry: DataFrame, as_of, period="hour", k: int = 10) -> DataFrame:
    """Busiest keyed callers in the window with registry details.

    Keys are compared exactly; unregistered keys stay with NULL details.
    """
    return with_owners(keyed_board(log, as_of, period, k), registry)


ANONYMOUS_GROUP = ("bucket", "index_key", "ip", "status_code")


def anonymous_groups(rows: DataFrame) -> DataFrame:
    """Sums per (bucket, index_key, ip, status_code) over well-formed anonymous rows."""
    return _sums(anonymous(rows).where(F.col("bucket").isNotNull()), *ANONYMOUS_GROUP)


def bucket_summaries_from_groups(groups: DataFrame) -> DataFrame:
    """Per bucket: sums, the raw sample ip and the top ip, from group sums.

    Two more aggregation levels on already reduced rows: (bucket, ip), then
    bucket. ``sample`` is the ip of the heaviest group (ties by ip);
    ``top_ip`` is the heaviest non-empty ip by its total weight (ties by ip),
    NULL if none. The arg-min aggregates are sort based, so they run on the
    (bucket, ip) level rather than on raw rows.
    """
    per_ip = groups.groupBy("bucket", "ip").agg(
        F.sum("n").alias("ip_n"),
        F.sum("latency").alias("latency"),
        F.sum("ok").alias("ok"),
        F.max("n").alias("heaviest_group"),
    )
    named = F.col("ip") != ""
    return per_ip.groupBy("bucket").agg(
        F.sum("ip_n").alias("n"),
        F.sum("latency").alias("latency"),
        F.sum("ok").alias("ok"),
        F.min_by(F.col("ip"), F.struct((-F.col("heaviest_group")).alias("w"), F.col("ip"))).alias("sample"),
        F.min_by(F.when(named, F.col("ip")),
                 F.when(named, F.struct((-F.col("ip_n")).alias("w"), F.col("ip")))).alias("top_ip"),
    )


def bucket_summaries(log: DataFrame, as_of, period="hour") -> DataFrame:
    """Per well-formed anonymous bucket of the window: sums, sample ip and top ip."""
    return bucket_summaries_from_groups(anonymous_groups(trailing_window(log, as_of, period)))


def anonymous_board_from_groups(groups: DataFrame, seconds: int, k: int) -> DataFrame:
    """Top-k buckets with ip_sample, top_ip and measures from group sums (lazy)."""
    top = (bucket_summaries_from_groups(groups)
           .orderBy(F.col("n").desc(), F.col("bucket").asc()).limit(check_k(k)))
    return top.select("bucket", F.nullif(F.col("sample"), F.lit("")).alias("ip_sample"), "top_ip",
                      *_finish(seconds))


def anonymous_board(log: DataFrame, as_of, period="hour", k: int = 10) -> DataFrame:
    """Top-k buckets of the window with ip_sample, top_ip and measures (lazy)."""
    p = resolve_period(period)
    groups = anonymous_groups(trailing_window(log, as_of, p))
    return anonymous_board_from_groups(groups, p.seconds, check_k(k))


def top_anonymous(log: DataFrame, as_of, period="hour", k: int = 10) -> DataFrame:
    """Busiest anonymous buckets, each with a sample IP.

    ``ip_sample`` is the ip of the bucket's heaviest (index, ip, status) group,
    ties by ip, NULL when that ip is ''.
    """
    return anonymous_board(log, as_of, period, k).select("bucket", "ip_sample", *MEASURES)
