"""Traffic per clock-aligned time bucket, for all traffic, one key or one bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqlens.functions.measures import latency_sum, mean_latency, weight_sum
from reqlens.functions.timecols import floor_time
from reqlens.operators.window import resolve_period, scoped, sorted_small, trailing_window

# Status columns of the zero-filled pivot when the caller names none.
DEFAULT_PIVOT_CODES = (200, 201, 304, 400, 404, 429, 500, 503)


def bucketed_sums(rows: DataFrame, grain_seconds: int, *keys: str) -> DataFrame:
    """Additive sums per (bucket_ts, *keys): request_count and latency total."""
    return (rows.withColumn("bucket_ts", floor_time(F.col("ts"), grain_seconds))
            .groupBy("bucket_ts", *keys)
            .agg(weight_sum().alias("request_count"), latency_sum().alias("latency")))


def timeline_of(rows: DataFrame, grain_seconds: int, *keys: str) -> DataFrame:
    """Only buckets with rows appear; no gap filling."""
    sums = bucketed_sums(rows, grain_seconds, *keys)
    out = sums.select("bucket_ts", *keys, "request_count",
                      mean_latency(F.col("latency"), F.col("request_count")).alias("avg_response_ms"))
    return out.orderBy("bucket_ts", *keys)


def _bounded(timeline: DataFrame, *keys: str) -> DataFrame:
    """A window timeline has at most (period / grain) buckets per key: sort it in one partition."""
    return sorted_small(timeline, "bucket_ts", *keys)


def usage_timeline(log: DataFrame, as_of, period="hour") -> DataFrame:
    """All traffic in the window (keyed, anonymous and malformed) per time bucket."""
    p = resolve_period(period)
    return _bounded(timeline_of(trailing_window(log, as_of, p), p.grain_seconds))


def user_timeline(log: DataFrame, api_key: str, as_of, period="hour") -> DataFrame:
    """One key's traffic per time bucket and status."""
    p = resolve_period(period)
    return _bounded(timeline_of(scoped(log, as_of, p, api_key=api_key), p.grain_seconds, "status_code"), "status_code")


def bucket_timeline(log: DataFrame, bucket: str, as_of, period="hour") -> DataFrame:
    """One anonymous bucket's traffic per time bucket and status."""
    p = resolve_period(period)
    return _bounded(timeline_of(scoped(log, as_of, p, bucket=bucket), p.grain_seconds, "status_code"), "status_code")


def status_pivot(timeline: DataFrame, codes=DEFAULT_PIVOT_CODES) -> DataFrame:
    """A (bucket_ts, status_code) timeline as one row per bucket_ts and one column per code.

    Missing cells are 0. Statuses outside ``codes`` fill no column, but their
    bucket_ts still gives a row. Conditional sums keep it to one hash aggregate
    with a fixed schema (no extra job to discover pivot values).
    """
    cells = [
        F.sum(F.when(F.col("status_code") == F.lit(int(c)), F.col("request_count")).otherwise(F.lit(0)))
        .cast("bigint").alias(f"status_{int(c)}")
        for c in codes
    ]
    return sorted_small(timeline.groupBy("bucket_ts").agg(*cells), "bucket_ts")


def user_status_pivot(log: DataFrame, api_key: str, as_of, period="hour",
                      codes=DEFAULT_PIVOT_CODES) -> DataFrame:
    return status_pivot(user_timeline(log, api_key, as_of, period), codes)


def bucket_status_pivot(log: DataFrame, bucket: str, as_of, period="hour",
                        codes=DEFAULT_PIVOT_CODES) -> DataFrame:
    return status_pivot(bucket_timeline(log, bucket, as_of, period), codes)
