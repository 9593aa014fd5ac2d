"""Edge cases: zero weights, zero-padded buckets, many groups, tier boundaries, NULL strings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reqlens.operators import boards, breakdowns, leaderboards
from reqlens.sources import schemas
from reqlens.sources.request_log import normalize_requests
from tests.fixtures import raw_frame

AS_OF = "2024-01-02 12:00:00"


def test_zero_weight_group_has_null_mean_and_rate(spark):
    # Made-up rows: a key whose only traffic carries weight 0.
    raw = raw_frame(spark, [("11:30:00", "kZ", "kZ_200", "1.1.1.1", "/a", "ua", "", 10.0, 200.0, 0)])
    log = normalize_requests(raw)
    row = leaderboards.top_users(log, spark.createDataFrame([], schemas.REGISTRY), AS_OF, "hour").first()
    assert (row.request_count, row.avg_response_ms, row.success_rate, row.requests_per_second) == (0, None, None, 0.0)
    assert [tuple(r) for r in breakdowns.user_status_breakdown(log, "kZ", AS_OF, "hour").collect()] == [(200, 0, None)]


def test_zero_padded_buckets_are_distinct(spark):
    raw = raw_frame(spark, [
        ("11:30:00", "", "anon_007_200", "1.1.1.1", "/a", "ua", "", 10.0, 200.0, 3),
        ("11:31:00", "", "anon_7_200", "1.1.1.2", "/a", "ua", "", 10.0, 200.0, 2),
    ])
    log = normalize_requests(raw)
    assert {r.bucket: r.request_count for r in leaderboards.top_anonymous(log, AS_OF, "hour").collect()} == \
        {"anon_007": 3, "anon_7": 2}
    assert [r.request_count for r in breakdowns.bucket_status_breakdown(log, "anon_7", AS_OF, "hour").collect()] == [2]


def test_no_cap_on_the_number_of_groups(spark):
    n = 12_000
    base = spark.range(n)
    ts = F.lit(dt.datetime(2024, 1, 2, 11, 30, tzinfo=dt.timezone.utc))
    log = base.select(
        ts.alias("ts"), F.lit("x").alias("index_key"), F.concat(F.lit("k"), F.col("id").cast("string")).alias("api_key"),
        F.lit("").alias("ip"), F.lit("").alias("url"), F.lit("").alias("user_agent"), F.lit("").alias("referrer"),
        F.lit(1.0).alias("response_ms"), F.lit(200).alias("status_code"),
        F.when(F.col("id") == n - 1, F.lit(5)).otherwise(F.lit(1)).cast("long").alias("weight"),
        F.lit(None).cast("string").alias("bucket"))
    board = leaderboards.keyed_board(log, AS_OF, "hour", n)
    assert board.count() == n
    assert board.first().api_key == f"k{n - 1}"


def test_tier_boundaries(spark):
    rates = spark.createDataFrame([(95.0,), (94.99,), (80.0,), (79.99,), (None,)], "success_rate double")
    assert [r.tier for r in boards.success_tiers(rates).collect()] == ["good", "warn", "warn", "bad", "bad"]


def test_null_strings_read_as_empty(spark):
    raw = raw_frame(spark, [("11:30:00", None, "anon_3_200", None, None, None, None, 1.0, 200.0, 1)])
    row = normalize_requests(raw).first()
    assert (row.api_key, row.ip, row.url, row.user_agent, row.referrer, row.bucket) == ("", "", "", "", "", "anon_3")
