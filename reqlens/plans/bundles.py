"""Dashboard bundles: the overview, drill-downs and the two boards.

All sections share one ``as_of``, fixed once by the caller, and each is the
same plan as its report run alone (a keyed board is computed once when the
bundle is built, then enriched). The sections scan the window separately, but
each scan reads only its own columns from the columnar source with the time
filter pushed down, which costs about as much as one wide scan and avoids
caching a window that can be far larger than memory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqlens.functions.timecols import utc_text
from reqlens.operators import boards, breakdowns, dimensions, geo, leaderboards, timelines
from reqlens.operators.window import check_api_key, check_bucket, resolve_period

BOARD_DEPTH = 100
SECTION_DEPTH = 10


def _section(name: str, df: DataFrame, item: Column, count: Column | None) -> DataFrame:
    c = count.cast("bigint") if count is not None else F.lit(None).cast("bigint")
    return df.select(F.lit(name).alias("section"), item.cast("string").alias("item"),
                     c.alias("request_count"))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _status_text() -> Column:
    return F.coalesce(F.col("status_code").cast("string"), F.lit(""))


def overview_report(log: DataFrame, registry: DataFrame, as_of, period="hour") -> DataFrame:
    """Both leaderboards (top 100), the timeline, and the top 10 agents and referrers."""
    p = resolve_period(period)
    return _union([
        _section("top_users", leaderboards.top_users(log, registry, as_of, p, BOARD_DEPTH),
                 F.col("api_key"), F.col("request_count")),
        _section("top_anonymous", leaderboards.top_anonymous(log, as_of, p, BOARD_DEPTH),
                 F.col("bucket"), F.col("request_count")),
        _section("usage_timeline", timelines.usage_timeline(log, as_of, p),
                 utc_text(F.col("bucket_ts")), F.col("request_count")),
        _section("top_agents", dimensions.top_agents(log, as_of, p, SECTION_DEPTH),
                 F.col("user_agent"), F.col("request_count")),
        _section("top_referrers", dimensions.top_referrers(log, as_of, p, SECTION_DEPTH),
                 F.col("referrer"), F.col("request_count")),
    ])


def _drilldown_common(timeline: DataFrame, breakdown: DataFrame, recent: DataFrame,
                      agents: DataFrame, referrers: DataFrame) -> list[DataFrame]:
    return [
        _section("timeline", timeline,
                 F.concat(utc_text(F.col("bucket_ts")), F.lit("|"), _status_text()), F.col("request_count")),
        _section("status_breakdown", breakdown, _status_text(), F.col("request_count")),
        _section("recent_urls", recent, F.col("url"), None),
        _section("top_agents", agents, F.col("user_agent"), F.col("request_count")),
        _section("top_referrers", referrers, F.col("referrer"), F.col("request_count")),
    ]


def key_drilldown_report(log: DataFrame, api_key: str, as_of, period="hour") -> DataFrame:
    """Everything shown for one key, flattened to (section, item, request_count)."""
    key = check_api_key(api_key)
    p = resolve_period(period)
    return _union(_drilldown_common(
        timelines.user_timeline(log, key, as_of, p),
        breakdowns.user_status_breakdown(log, key, as_of, p),
        dimensions.user_recent_urls(log, key, as_of, p, SECTION_DEPTH),
        dimensions.user_top_agents(log, key, as_of, p, SECTION_DEPTH),
        dimensions.user_top_referrers(log, key, as_of, p, SECTION_DEPTH),
    ))


def bucket_drilldown_report(log: DataFrame, bucket: str, as_of, period="hour") -> DataFrame:
    """Everything shown for one bucket, plus its top IP with that IP's weight."""
    b = check_bucket(bucket)
    p = resolve_period(period)
    parts = _drilldown_common(
        timelines.bucket_timeline(log, b, as_of, p),
        breakdowns.bucket_status_breakdown(log, b, as_of, p),
        dimensions.bucket_recent_urls(log, b, as_of, p, SECTION_DEPTH),
        dimensions.bucket_top_agents(log, b, as_of, p, SECTION_DEPTH),
        dimensions.bucket_top_referrers(log, b, as_of, p, SECTION_DEPTH),
    )
    top_ip = dimensions.bucket_top_ip_count(log, b, as_of, p)
    parts.append(_section("top_ip", top_ip, F.col("ip"), F.col("request_count")))
    return _union(parts)


def user_board(log: DataFrame, registry: DataFrame, as_of, period="hour") -> DataFrame:
    """The keyed board as listed: top 100 ranked, labelled and tiered."""
    board = leaderboards.top_users(log, registry, as_of, period, BOARD_DEPTH)
    out = boards.success_tiers(boards.user_labels(boards.ranked(board, "api_key")))
    return out.select("rank", "api_key", "display_name", "contact", "request_count",
                      "requests_per_second", "avg_response_ms", "success_rate", "tier").sortWithinPartitions("rank")


def anonymous_board(log: DataFrame, lookups: DataFrame, as_of, period="hour",
                    ttl=geo.DEFAULT_TTL) -> DataFrame:
    """The anonymous board as listed: top 100 ranked, with top IP, labels and tier."""
    labelled = geo.anonymous_labels(log, lookups, as_of, period, BOARD_DEPTH, ttl)
    out = boards.success_tiers(boards.ranked(labelled, "bucket"))
    return out.select("rank", "bucket", "ip_sample", "top_ip", "resolved_ip", "display_name", "details",
                      "request_count", "requests_per_second", "avg_response_ms", "success_rate",
                      "tier").sortWithinPartitions("rank")
