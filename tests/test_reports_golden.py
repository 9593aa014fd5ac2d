"""Golden results on the hand-built fixture (period 'hour', as_of 12:02:30)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reqlens.functions.timecols import utc_text
from reqlens.operators import breakdowns, dimensions, geo, leaderboards, timelines
from tests.fixtures import AS_OF, golden_log, golden_registry


@pytest.fixture(scope="module")
def log(spark):
    return golden_log(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_top_users_edges_ties_and_names(spark, log):
    out = rows(leaderboards.top_users(log, golden_registry(spark), AS_OF, "hour", 10))
    assert out == [
        ("kA", None, "a@example.org", None, 16, 0.0, 96.88, 93.75),
        ("kB", None, None, None, 16, 0.0, 20.0, 0.0),
    ]


def test_top_anonymous_drops_junk_and_rounds_half_up_on_doubles(log):
    out = rows(leaderboards.top_anonymous(log, AS_OF, "hour", 10))
    assert out == [
        ("anon_1", "10.0.0.1", 14, 0.0, 11.43, 71.43),
        ("anon_20", "10.0.0.9", 9, 0.0, 40.0, 100.0),
        ("anon_9", None, 1, 0.0, 1.0, 100.0),
    ]


def test_top_ip_differs_from_sample(log):
    out = {r.bucket: (r.ip_sample, r.top_ip, r.resolved_ip) for r in geo.top_ip_per_bucket(log, AS_OF, "hour").collect()}
    assert out["anon_1"] == ("10.0.0.1", "10.0.0.2", "10.0.0.2")
    assert out["anon_9"] == (None, None, None)


def test_usage_timeline_partial_buckets_and_junk_counted(log):
    def t(clock):
        return dt.datetime(2024, 1, 2, *map(int, clock.split(":")))

    out = [(r.bucket_ts.replace(tzinfo=None), r.request_count, r.avg_response_ms)
           for r in timelines.usage_timeline(log, AS_OF, "hour").collect()]
    assert out == [
        (t("11:00"), 11, 118.18), (t("11:05"), 5, 50.0), (t("11:10"), 14, 11.43), (t("11:20"), 9, 40.0),
        (t("11:30"), 16, 20.0), (t("11:40"), 1, 1.0), (t("11:45"), 2, 70.0),
    ]


def test_breakdowns_share_of_total_and_exact_bucket(log):
    assert rows(breakdowns.user_status_breakdown(log, "kA", AS_OF, "hour")) == [(200, 15, 93.75), (500, 1, 6.25)]
    assert rows(breakdowns.bucket_status_breakdown(log, "anon_1", AS_OF, "hour")) == [(200, 10, 71.43), (429, 4, 28.57)]
    assert rows(breakdowns.bucket_status_breakdown(log, "anon_9", AS_OF, "hour")) == [(200, 1, 100.0)]


def test_bucket_top_ip_ignores_empty_ips(log):
    assert rows(dimensions.bucket_top_ip(log, "anon_1", AS_OF, "hour")) == [("10.0.0.2",)]
    assert rows(dimensions.bucket_top_ip(log, "anon_9", AS_OF, "hour")) == []


def test_recent_urls_distinct_newest_first(log):
    assert [r.url for r in dimensions.user_recent_urls(log, "kA", AS_OF, "hour").collect()] == ["/a", "/b"]


def test_top_agents_and_referrers_over_all_traffic(log):
    assert rows(dimensions.top_agents(log, AS_OF, "hour")) == [("bot", 25), ("curl", 11), ("py", 5)]
    assert rows(dimensions.top_referrers(log, AS_OF, "hour")) == [("r1", 15), ("r2", 4)]


def test_status_pivot_zero_fills(log):
    out = [(r.bucket_ts.minute, r.status_200, r.status_500)
           for r in timelines.user_status_pivot(log, "kA", AS_OF, "hour").collect()]
    assert out == [(0, 10, 1), (5, 5, 0)]


def test_k_zero_and_invalid_arguments(log, spark):
    assert rows(dimensions.top_agents(log, AS_OF, "hour", 0)) == []
    with pytest.raises(ValueError):
        dimensions.top_agents(log, AS_OF, "week")
    with pytest.raises(ValueError):
        dimensions.top_agents(log, AS_OF, "hour", -1)
    with pytest.raises(ValueError):
        breakdowns.user_status_breakdown(log, "", AS_OF, "hour")
    for bad in ("anon_", "anon_1_", "ANON_1", "anon_1' OR 1=1", "anon_１"):
        with pytest.raises(ValueError):
            breakdowns.bucket_status_breakdown(log, bad, AS_OF, "hour")


def test_results_do_not_depend_on_session_time_zone(spark, log):
    before = rows(timelines.usage_timeline(log, AS_OF, "day"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        after = rows(timelines.usage_timeline(log, AS_OF, "day"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [(r[0].timestamp(),) + r[1:] for r in before] == [(r[0].timestamp(),) + r[1:] for r in after]


def test_empty_boards_for_k_zero_and_empty_window(spark, log):
    assert rows(leaderboards.top_users(log, golden_registry(spark), AS_OF, "hour", 0)) == []
    assert rows(leaderboards.top_users(log, golden_registry(spark), "2030-01-01 00:00:00", "hour", 10)) == []
    assert rows(geo.top_ip_per_bucket(log, "2030-01-01 00:00:00", "hour")) == []
    assert rows(breakdowns.user_status_breakdown(log, "kZ", AS_OF, "hour")) == []


def test_times_are_written_in_utc_when_the_session_zone_changes_its_clocks(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.range(5, 7).select(utc_text(F.timestamp_seconds(F.lit(1762041600) + F.col("id") * 3600)))
        assert [r[0] for r in times.collect()] == ["2025-11-02 05:00:00", "2025-11-02 06:00:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
