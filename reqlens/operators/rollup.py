"""Hourly additive rollup per caller and status.

Every report's measures are sums, so hourly sums per (scope, status) serve
window reports without rescanning the window's rows: ``window_sums`` takes
the whole hours from the rollup and only the partial edge hours from raw
rows (see ``top_users_from_rollup``). The table is partitioned by the UTC
date of ``hour_start``. Each load keeps its own sums, and reading adds them, so
late rows merge into their group and repeating a load changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqlens.functions.measures import latency_sum, mean_latency, weight_sum
from reqlens.functions.timecols import (MICROS_PER_SECOND, date_of_micros, floor_time, instant, to_micros,
                                        utc_date)
from reqlens.operators.breakdowns import shares
from reqlens.operators.leaderboards import keyed_board_from_sums, with_owners
from reqlens.operators.window import check_k, resolve_period, sorted_small
from reqlens.sources import schemas
from reqlens.sources.parts import read_parts, write_part

HOUR_MICROS = 3_600 * MICROS_PER_SECOND

ROLLUP_KEYS = ["hour_start", "scope_kind", "scope", "status_code"]
ROLLUP_COLUMNS = ROLLUP_KEYS + ["request_count", "latency_sum", "row_count"]


def scope_columns() -> dict:
    keyed = F.col("api_key") != ""
    bucketed = (F.col("api_key") == "") & F.col("bucket").isNotNull()
    kind = F.when(keyed, "key").when(bucketed, "bucket").otherwise("other")
    scope = F.when(keyed, F.col("api_key")).when(bucketed, F.col("bucket")).otherwise(F.lit(""))
    return {"scope_kind": kind, "scope": scope}


def hourly_usage_rollup(requests: DataFrame) -> DataFrame:
    """One row per (hour_start, scope_kind, scope, status_code) with additive sums."""
    rows = requests.withColumns({"hour_start": floor_time(F.col("ts"), 3600), **scope_columns()})
    return rows.groupBy(*ROLLUP_KEYS).agg(
        weight_sum().alias("request_count"),
        latency_sum().alias("latency_sum"),
        F.count(F.lit(1)).alias("row_count"),
    )


def merge_rollups(*rollups: DataFrame) -> DataFrame:
    """Add rollups of disjoint row sets group by group; each group appears once."""
    both = rollups[0].select(*ROLLUP_COLUMNS)
    for r in rollups[1:]:
        both = both.unionByName(r.select(*ROLLUP_COLUMNS))
    return both.groupBy(*ROLLUP_KEYS).agg(
        F.sum("request_count").alias("request_count"),
        F.sum("latency_sum").alias("latency_sum"),
        F.sum("row_count").alias("row_count"),
    )


def write_rollup(rollup: DataFrame, path: str, load: str) -> None:
    """Add the sums of one load to the table at ``path``; the same load replaces its earlier sums."""
    rows = rollup.select(*ROLLUP_COLUMNS).withColumn("hour_date", utc_date(F.col("hour_start")))
    write_part(rows, path, load, "hour_date")


def read_rollup(spark: SparkSession, path: str) -> DataFrame:
    """The stored rollup over all loads; each group appears once."""
    return merge_rollups(read_parts(spark, path, schemas.ROLLUP))


def window_sums(rollup: DataFrame, requests: DataFrame, as_of, period="hour") -> DataFrame:
    """Sums per (scope_kind, scope, status_code) over the window ``(as_of - P, as_of]``.

    Whole hours inside the window come from the rollup; the partial hours at
    either edge come from the raw rows, so the result equals the sums over
    the window's rows while reading at most two hours of them.
    """
    both = _window_cells(rollup, requests, as_of, period)
    return both.groupBy("scope_kind", "scope", "status_code").agg(
        F.sum("request_count").alias("request_count"),
        F.sum("latency_sum").alias("latency_sum"),
        F.sum("row_count").alias("row_count"),
    )


def top_users_from_rollup(rollup: DataFrame, requests: DataFrame, registry: DataFrame, as_of, period="hour",
                          k: int = 10) -> DataFrame:
    """``top_users`` served from the hourly rollup plus the raw rows of the edge hours."""
    p = resolve_period(period)
    k = check_k(k)
    sums = window_sums(rollup, requests, as_of, p).where(F.col("scope_kind") == "key")
    ok = F.when(F.col("status_code").between(200, 299), F.col("request_count")).otherwise(F.lit(0))
    per_key = sums.groupBy(F.col("scope").alias("api_key")).agg(
        F.sum("request_count").alias("n"), F.sum("latency_sum").alias("latency"), F.sum(ok).alias("ok"))
    return with_owners(keyed_board_from_sums(per_key, p.seconds, k), registry)


def _window_cells(rollup: DataFrame, requests: DataFrame, as_of, period) -> DataFrame:
    """Hourly cells of the window: whole hours from the rollup, edge hours rolled up from rows."""
    p = resolve_period(period)
    hi = to_micros(as_of)
    lo = hi - p.seconds * MICROS_PER_SECOND
    first = (lo // HOUR_MICROS + 1) * HOUR_MICROS
    last = (hi // HOUR_MICROS) * HOUR_MICROS
    inside = rollup.where((F.col("hour_start") >= instant(first)) & (F.col("hour_start") < instant(last)))
    ts = F.col("ts")
    edges = requests.where(((ts > instant(lo)) & (ts < instant(first))) | ((ts >= instant(last)) & (ts <= instant(hi))))
    if "event_date" in requests.columns:
        edges = edges.where(F.col("event_date").between(F.lit(date_of_micros(lo)), F.lit(date_of_micros(hi))))
    return merge_rollups(inside, hourly_usage_rollup(edges))


def usage_timeline_from_rollup(rollup: DataFrame, requests: DataFrame, as_of, scope_kind: str | None = None,
                               scope: str | None = None) -> DataFrame:
    """The 'day' timeline (1 hour grain, the rollup's own) served from the rollup.

    With ``scope_kind``/``scope`` it is one key's or one bucket's timeline by
    status, as ``user_timeline`` and ``bucket_timeline`` give it.
    """
    cells = _window_cells(rollup, requests, as_of, "day")
    keys = []
    if scope_kind is not None:
        cells = cells.where((F.col("scope_kind") == scope_kind) & (F.col("scope") == F.lit(scope)))
        keys = ["status_code"]
    sums = cells.groupBy(F.col("hour_start").alias("bucket_ts"), *keys).agg(
        F.sum("request_count").alias("request_count"), F.sum("latency_sum").alias("latency"))
    out = sums.select("bucket_ts", *keys, "request_count",
                      mean_latency(F.col("latency"), F.col("request_count")).alias("avg_response_ms"))
    return sorted_small(out, "bucket_ts", *keys)


def status_breakdown_from_rollup(rollup: DataFrame, requests: DataFrame, scope_kind: str, scope: str, as_of,
                                 period="hour") -> DataFrame:
    """One key's or bucket's requests per status in the window, served from the rollup."""
    sums = window_sums(rollup, requests, as_of, period)
    counts = (sums.where((F.col("scope_kind") == scope_kind) & (F.col("scope") == F.lit(scope)))
              .groupBy("status_code").agg(F.sum("request_count").alias("request_count")))
    return shares(counts)
