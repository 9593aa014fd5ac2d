"""Top values of a dimension (agents, referrers, IPs) and most recent URLs.

Values are compared exactly as stored: case, white space and escapes matter.
Partial aggregation shrinks hot values before the shuffle; the top-k is a
``TakeOrderedAndProject`` so no full sort of the groups happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqlens.functions.measures import weight_sum
from reqlens.operators.window import check_k, scoped, trailing_window


def value_sums(rows: DataFrame, dim: str) -> DataFrame:
    """Weight per non-empty value of ``dim``, as ``request_count``."""
    return rows.where(F.col(dim) != "").groupBy(dim).agg(weight_sum().alias("request_count"))


def top_from_sums(sums: DataFrame, dim: str, k: int) -> DataFrame:
    """The k heaviest values from per-value sums, ties by value ascending."""
    return sums.orderBy(F.col("request_count").desc(), F.col(dim).asc()).limit(check_k(k))


def top_values(rows: DataFrame, dim: str, k: int) -> DataFrame:
    """The k heaviest non-empty values of ``dim``, ties by value ascending."""
    k = check_k(k)
    return top_from_sums(value_sums(rows, dim), dim, k)


def recent_values(rows: DataFrame, dim: str, k: int) -> DataFrame:
    """The k most recently seen non-empty values of ``dim`` (unweighted), ties by value."""
    k = check_k(k)
    seen = rows.where(F.col(dim) != "").groupBy(dim).agg(F.max("ts").alias("last_seen"))
    return seen.orderBy(F.col("last_seen").desc(), F.col(dim).asc()).limit(k)


def top_agents(log: DataFrame, as_of, period="hour", k: int = 10) -> DataFrame:
    return top_values(trailing_window(log, as_of, period), "user_agent", k)


def top_referrers(log: DataFrame, as_of, period="hour", k: int = 10) -> DataFrame:
    return top_values(trailing_window(log, as_of, period), "referrer", k)


def user_top_agents(log: DataFrame, api_key: str, as_of, period="hour", k: int = 10) -> DataFrame:
    return top_values(scoped(log, as_of, period, api_key=api_key), "user_agent", k)


def user_top_referrers(log: DataFrame, api_key: str, as_of, period="hour", k: int = 10) -> DataFrame:
    return top_values(scoped(log, as_of, period, api_key=api_key), "referrer", k)


def bucket_top_agents(log: DataFrame, bucket: str, as_of, period="hour", k: int = 10) -> DataFrame:
    return top_values(scoped(log, as_of, period, bucket=bucket), "user_agent", k)


def bucket_top_referrers(log: DataFrame, bucket: str, as_of, period="hour", k: int = 10) -> DataFrame:
    return top_values(scoped(log, as_of, period, bucket=bucket), "referrer", k)


def user_recent_urls(log: DataFrame, api_key: str, as_of, period="hour", k: int = 10) -> DataFrame:
    return recent_values(scoped(log, as_of, period, api_key=api_key), "url", k)


def bucket_recent_urls(log: DataFrame, bucket: str, as_of, period="hour", k: int = 10) -> DataFrame:
    return recent_values(scoped(log, as_of, period, bucket=bucket), "url", k)


def bucket_top_ip_count(log: DataFrame, bucket: str, as_of, period="hour") -> DataFrame:
    """The bucket's heaviest non-empty ip with its weight; no row when there is none."""
    return top_values(scoped(log, as_of, period, bucket=bucket), "ip", 1)


def bucket_top_ip(log: DataFrame, bucket: str, as_of, period="hour") -> DataFrame:
    return bucket_top_ip_count(log, bucket, as_of, period).select("ip")
