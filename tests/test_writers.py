"""Writers: canonical log ingest, quarantine, exports and rollups."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reqlens import jobs
from reqlens.operators import backfill, leaderboards, rollup
from reqlens.sources import export, request_log
from reqlens.sources import tables as t
from tests.conftest import data_dir
from tests.fixtures import AS_OF, golden_log, golden_registry, raw_frame
from tests.oracle import spark_rows


def test_ingest_rerun_replaces_partitions(spark, scratch_dir):
    raw = t.read_raw_requests(spark, t.table_path(os.path.join(data_dir(), "sf0.001"), "request_log"))
    out, bad = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "bad")
    request_log.ingest_request_log(raw, out, bad, "june")
    request_log.ingest_request_log(raw, out, bad, "june")
    written = t.read_requests(spark, out)
    assert written.count() == raw.count()
    assert spark.read.parquet(bad).count() == request_log.invalid_request_rows(raw).count()
    dates = {r.event_date for r in written.select("event_date").distinct().collect()}
    assert {d.isoformat() for d in dates} == {p.split("=")[1] for p in os.listdir(out) if p.startswith("event_date=")}


def test_normalize_and_quarantine_rules(spark):
    # Made-up raw rows, each with one defect.
    rows = [
        ("11:00:00", None, "anon_012_200", None, None, None, None, float("nan"), 200.5, 1),
        ("11:00:01", "", "ANON_12_200", "1.2.3.4", "/u", "a", "r", 5.0, float("nan"), 0),
        ("11:00:02", "", "anon_12", "1.2.3.4", "/u", "a", "r", 5.0, 200.0, 1),
        ("11:00:03", "k", "anything", "1.2.3.4", "/u", "a", "r", -1.0, 99.0, 1),
        ("11:00:04", "k", "k_200", "1.2.3.4", "/u", "a", "r", 5.0, 200.0, 0),
        ("11:00:05", "", "anon_3_200", "1.2.3.4", "/u", "a", "r", 5.0, 200.0, 2),
    ]
    raw = raw_frame(spark, rows)
    canon = request_log.normalize_requests(raw).orderBy("ts").collect()
    assert [(r.api_key, r.ip, r.response_ms, r.status_code, r.bucket) for r in canon[:3]] == [
        ("", "", None, 200, "anon_012"), ("", "1.2.3.4", 5.0, None, None), ("", "1.2.3.4", 5.0, 200, None)]
    reasons = [r.reason for r in request_log.invalid_request_rows(raw).orderBy("timestamp").collect()]
    assert reasons == ["bad_status", "bad_index", "bad_index", "bad_status", "bad_weight"]


def test_export_round_trip_replaces_earlier_output(spark, scratch_dir):
    board = leaderboards.top_users(golden_log(spark), golden_registry(spark), AS_OF, "hour", 10)
    out = os.path.join(scratch_dir, "export")
    export.export_report(board, out, "hour", AS_OF)
    export.export_report(board, out, "hour", AS_OF)
    lines = [json.loads(x) for f in os.listdir(out) if f.endswith(".json") for x in open(os.path.join(out, f))]
    assert len(lines) == 2 and all(x["generated_at"] == "2024-01-02T12:02:30.000000Z" for x in lines)
    schema = board.schema.add("period", "string").add("generated_at", "timestamp")
    rows = export.read_export(spark, out, schema).orderBy("api_key").collect()
    assert rows[1].name is None and rows[0].generated_at is not None


def test_rollup_merge_of_disjoint_halves_equals_whole(spark):
    log = jobs.requests(spark, os.path.join(data_dir(), "sf0.001"))
    first, second = log.where(F.col("weight") % 2 == 0), log.where(F.col("weight") % 2 == 1)
    merged = rollup.merge_rollups(rollup.hourly_usage_rollup(first), rollup.hourly_usage_rollup(second))
    whole = rollup.hourly_usage_rollup(log)

    def key(df):
        return sorted((r.hour_start, r.scope_kind, r.scope, r.status_code if r.status_code is not None else -1,
                       r.request_count, r.row_count, round(r.latency_sum or 0.0, 6)) for r in df.collect())

    assert key(merged) == key(whole)


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1), (0, 1, 0)])
def test_loads_that_share_dates_equal_a_single_load(spark, scratch_dir, order):
    raw = t.read_raw_requests(spark, t.table_path(os.path.join(data_dir(), "sf0.001"), "request_log"))
    log, bad, sums = (os.path.join(scratch_dir, name) for name in ("log", "bad", "sums"))
    for i in order:
        load = raw.where(F.pmod(F.unix_micros("timestamp"), F.lit(2)) == i)
        request_log.ingest_request_log(load, log, bad, f"load-{i}")
        rollup.write_rollup(rollup.hourly_usage_rollup(request_log.normalize_requests(load)), sums, f"load-{i}")
    whole = request_log.normalize_requests(raw)
    assert Counter(spark_rows(t.read_requests(spark, log))[1]) == Counter(spark_rows(whole)[1])
    assert spark.read.parquet(bad).count() == request_log.invalid_request_rows(raw).count()
    assert Counter(spark_rows(rollup.read_rollup(spark, sums))[1]) == \
        Counter(spark_rows(rollup.hourly_usage_rollup(whole))[1])


def test_backfill_replaces_the_replayed_hours_only(spark, scratch_dir):
    log = golden_log(spark)
    every = backfill.backfill_top_users(log, "2024-01-02 10:00:00", "2024-01-02 14:00:00")
    out = os.path.join(scratch_dir, "history")
    quiet = backfill.backfill_top_users(log, "2024-01-02 02:00:00", "2024-01-02 03:00:00")
    backfill.write_backfill(quiet, out, "2024-01-02 02:00:00", "2024-01-02 03:00:00")
    assert backfill.read_backfill(spark, out).collect() == []
    for start, end in (("12", "12"), ("13", "14"), ("13", "13")):
        hours = f"2024-01-02 {start}:00:00", f"2024-01-02 {end}:00:00"
        backfill.write_backfill(backfill.backfill_top_users(log, *hours), out, *hours)
    stored = sorted(map(tuple, backfill.read_backfill(spark, out).collect()))
    assert stored == sorted(map(tuple, every.collect()))
    assert [(r[0].hour, r[1], r[2], r[3]) for r in stored] == [(12, 1, "kA", 66), (12, 2, "kB", 16), (13, 1, "kA", 50)]
    emptied = backfill.backfill_top_users(log.where("ts < '2024-01-02 12:00:00'"), "2024-01-02 13:00:00", "2024-01-02 14:00:00")
    backfill.write_backfill(emptied, out, "2024-01-02 13:00:00", "2024-01-02 14:00:00")
    assert {r.as_of.hour for r in backfill.read_backfill(spark, out).collect()} == {12}


def test_top_users_served_from_the_rollup_equals_the_direct_board(spark):
    tables = os.path.join(data_dir(), "sf0.01")
    log = jobs.requests(spark, tables)
    keys = jobs.api_keys(spark, tables)
    table = rollup.hourly_usage_rollup(log)
    for as_of in ("2025-06-08 12:00:00", "2025-06-08 12:17:31.250001", "2025-06-05 00:00:00.000001"):
        for period in ("hour", "day"):
            direct = [tuple(r) for r in leaderboards.top_users(log, keys, as_of, period, 15).collect()]
            served = [tuple(r) for r in rollup.top_users_from_rollup(table, log, keys, as_of, period, 15).collect()]
            assert served == direct, (as_of, period)


def test_timelines_and_breakdowns_served_from_the_rollup(spark):
    from reqlens.operators import breakdowns, timelines

    log = jobs.requests(spark, os.path.join(data_dir(), "sf0.01"))
    table = rollup.hourly_usage_rollup(log)
    key, bucket = jobs.DEFAULTS.api_key, jobs.DEFAULTS.bucket
    for as_of in ("2025-06-08 12:00:00", "2025-06-08 12:17:31.250001"):
        assert rows_of(rollup.usage_timeline_from_rollup(table, log, as_of)) == \
            rows_of(timelines.usage_timeline(log, as_of, "day"))
        assert rows_of(rollup.usage_timeline_from_rollup(table, log, as_of, "key", key)) == \
            rows_of(timelines.user_timeline(log, key, as_of, "day"))
        assert rows_of(rollup.usage_timeline_from_rollup(table, log, as_of, "bucket", bucket)) == \
            rows_of(timelines.bucket_timeline(log, bucket, as_of, "day"))
        for period in ("hour", "day"):
            assert rows_of(rollup.status_breakdown_from_rollup(table, log, "key", key, as_of, period)) == \
                rows_of(breakdowns.user_status_breakdown(log, key, as_of, period))


def rows_of(df):
    return [tuple(r) for r in df.collect()]
