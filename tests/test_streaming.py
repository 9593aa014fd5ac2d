"""Streams equal their batch rule, across several micro-batches and a restart.

The sample log is split into files that arrive in two waves; the stream is
run to completion on the first wave, stopped, and restarted from its
checkpoint once the second wave has arrived.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from reqlens.functions.timecols import to_micros
from reqlens.operators import dimensions, leaderboards, registry, rollup, timelines
from reqlens.sources import request_log, schemas
from reqlens.sources import tables as t
from reqlens.streaming import aggregates, boards, ingest
from reqlens.streaming import registry as stream_registry
from reqlens.streaming.sources import stream_key_edits, stream_raw_requests
from tests.conftest import data_dir
from tests.fixtures import at, golden_registry, raw_frame
from tests.oracle import spark_rows

PARTS = 4


def split_table(source: str, folder: str, parts: int, first: int) -> tuple[str, list[str]]:
    """Write the first ``first`` of ``parts`` slices now; return the rest to add later."""
    table = pq.read_table(source)
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    later = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        piece = table.slice(i * step, step)
        if i < first:
            pq.write_table(piece, path)
        else:
            later.append((path, piece))
    return folder, later


def arrive(later) -> None:
    for path, piece in later:
        pq.write_table(piece, path)


def same(a, b) -> None:
    from collections import Counter

    assert Counter(spark_rows(a)[1]) == Counter(spark_rows(b)[1])


@pytest.fixture(params=["sf0.001"])
def tables(request, spark):
    return os.path.join(data_dir(), request.param)


@pytest.fixture(params=["sf0.001", "odd"])
def dirty_tables(request, spark):
    return os.path.join(data_dir(), request.param)


def run_twice(start, folder, later) -> None:
    """Run a stream to completion, add the late files, and restart it from its checkpoint."""
    start().awaitTermination()
    arrive(later)
    start().awaitTermination()


def test_stream_ingest_equals_batch_after_restart(spark, dirty_tables, scratch_dir):
    tables = dirty_tables
    folder, later = split_table(t.table_path(tables, "request_log"), os.path.join(scratch_dir, "in"), PARTS, 2)
    out, cp = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "cp")

    def start():
        return ingest.start_ingest(stream_raw_requests(spark, folder, 1), out, cp)

    run_twice(start, folder, later)
    batch = request_log.normalize_requests(t.read_raw_requests(spark, t.table_path(tables, "request_log")))
    streamed = t.read_requests(spark, out)
    same(streamed.select(*batch.columns), batch)


@pytest.mark.parametrize("scope,keys", [("all", []), ("key", ["api_key", "status_code"]),
                                        ("bucket", ["bucket", "status_code"])])
def test_stream_timeline_equals_batch_after_restart(spark, tables, scratch_dir, scope, keys):
    folder, later = split_table(t.table_path(tables, "request_log"), os.path.join(scratch_dir, "in"), PARTS, 2)
    out, cp = os.path.join(scratch_dir, "timeline"), os.path.join(scratch_dir, "cp")

    def start():
        return aggregates.start_timeline(stream_raw_requests(spark, folder, 1), out, cp, "5 minutes", scope)

    run_twice(start, folder, later)
    rows = request_log.normalize_requests(t.read_raw_requests(spark, t.table_path(tables, "request_log")))
    if scope == "key":
        rows = rows.where("api_key <> ''")
    elif scope == "bucket":
        rows = rows.where("api_key = '' AND bucket IS NOT NULL")
    expected = timelines.timeline_of(rows, 300, *keys)
    same(aggregates.read_timeline(spark, out, scope).select(*expected.columns), expected)


def test_stream_rollup_equals_batch_and_replay_is_harmless(spark, dirty_tables, scratch_dir):
    tables = dirty_tables
    folder, later = split_table(t.table_path(tables, "request_log"), os.path.join(scratch_dir, "in"), PARTS, 2)
    out, cp = os.path.join(scratch_dir, "rollup"), os.path.join(scratch_dir, "cp")

    def start():
        return aggregates.start_hourly_rollup(stream_raw_requests(spark, folder, 1), out, cp)

    run_twice(start, folder, later)
    start().awaitTermination()
    expected = rollup.hourly_usage_rollup(
        request_log.normalize_requests(t.read_raw_requests(spark, t.table_path(tables, "request_log"))))
    same(rollup.read_rollup(spark, out), expected.select(*rollup.ROLLUP_COLUMNS))


@pytest.mark.parametrize("period", ["hour", "day"])
def test_stream_boards_equal_batch_at_latest_event_time(spark, tables, scratch_dir, period):
    log = request_log.normalize_requests(t.read_raw_requests(spark, t.table_path(tables, "request_log")))
    latest = log.selectExpr("max(unix_micros(ts)) AS m").first()["m"]
    keys = t.read_registry(spark, t.table_path(tables, "api_keys_archive"))
    cases = {
        "users": (boards.users_board(keys, period, 10), leaderboards.top_users(log, keys, latest, period, 10)),
        "anonymous": (boards.anonymous_board(period, 10), leaderboards.top_anonymous(log, latest, period, 10)),
        "agents": (boards.values_board("user_agent", 10), dimensions.top_agents(log, latest, period, 10)),
        "referrers": (boards.values_board("referrer", 10), dimensions.top_referrers(log, latest, period, 10)),
    }
    for name, (spec, expected) in cases.items():
        folder, later = split_table(t.table_path(tables, "request_log"), os.path.join(scratch_dir, name, "in"),
                                    PARTS, 2)
        store, cp = os.path.join(scratch_dir, name, "store"), os.path.join(scratch_dir, name, "cp")

        def start():
            return boards.start_board(stream_raw_requests(spark, folder, 1), store, cp, spec, period)

        run_twice(start, folder, later)
        same(boards.read_current_report(spark, store), expected)


def test_refreshing_any_report_equals_batch(spark, tables, scratch_dir):
    folder, later = split_table(t.table_path(tables, "request_log"), os.path.join(scratch_dir, "in"), PARTS, 2)
    log = request_log.normalize_requests(t.read_raw_requests(spark, t.table_path(tables, "request_log")))
    latest = log.selectExpr("max(unix_micros(ts)) AS m").first()["m"]
    store, cp = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "cp")

    def report(lg, as_of):
        return timelines.usage_timeline(lg, as_of, "day")

    def start():
        return boards.start_refreshing_report(stream_raw_requests(spark, folder, 1), store, cp, report)

    run_twice(start, folder, later)
    same(boards.read_current_report(spark, store), report(log, latest))
    assert to_micros(latest) == latest


def test_stream_key_edits_order_is_by_arrival_time_not_batch(spark, tables, scratch_dir):
    edits = t.read_key_edits(spark, t.table_path(tables, "key_edits"))
    base = t.read_registry(spark, t.table_path(tables, "api_keys_archive"))
    folder = os.path.join(scratch_dir, "edits")
    os.makedirs(folder)
    table = pq.read_table(t.table_path(tables, "key_edits"))
    half = table.num_rows // 2
    # Later edits arrive first, earlier ones in the second batch.
    pq.write_table(table.slice(half), os.path.join(folder, "part-00000.parquet"))
    store, cp = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "cp")

    def start():
        return stream_registry.start_key_edits(stream_key_edits(spark, folder, 1), store, cp)

    start().awaitTermination()
    pq.write_table(table.slice(0, half), os.path.join(folder, "part-00001.parquet"))
    start().awaitTermination()
    same(stream_registry.read_registry_snapshot(base, store),
         registry.apply_key_edits(base, edits))
    same(stream_registry.read_rejected(spark, store), registry.rejected_key_edits(edits))


def test_single_pass_ingest_with_quarantine_equals_batch(spark, dirty_tables, scratch_dir):
    tables = dirty_tables
    folder, later = split_table(t.table_path(tables, "request_log"), os.path.join(scratch_dir, "in"), PARTS, 2)
    out, bad, cp = (os.path.join(scratch_dir, n) for n in ("log", "bad", "cp"))

    def start():
        return ingest.start_ingest_with_quarantine(stream_raw_requests(spark, folder, 1), out, bad, cp)

    run_twice(start, folder, later)
    start().awaitTermination()
    raw = t.read_raw_requests(spark, t.table_path(tables, "request_log"))
    same(t.read_requests(spark, out), request_log.normalize_requests(raw))
    quarantined = spark.read.parquet(bad).drop("part", "event_date")
    same(quarantined, request_log.invalid_request_rows(raw))


def late_and_unrelated_files(spark, folder, kind):
    """Made-up log files: first one without a row of ``kind``, an empty one, then one with and a last one without."""
    keyed = ("k1", "k1_200") if kind == "key" else ("", "anon_5_200")
    other = ("", "anon_5_200") if kind == "key" else ("k1", "k1_200")
    files = [[("08:00:00", *other)], [], [("09:59:00", *keyed), ("04:30:00", *keyed)], [("15:00:00", *other)]]
    for i, rows in enumerate(files):
        frame = raw_frame(spark, [(t, key, index, "10.0.0.1", "/u", "", "", 5.0, 200.0, 3) for t, key, index in rows])
        pq.write_table(frame.toArrow(), os.path.join(folder, f"part-{i}.parquet"))
        os.utime(os.path.join(folder, f"part-{i}.parquet"), (i + 1, i + 1))
    return request_log.normalize_requests(t.read_raw_requests(spark, folder))


@pytest.mark.parametrize("kind", ["key", "bucket"])
def test_streams_survive_batches_without_matching_rows(spark, scratch_dir, kind):
    folder = os.path.join(scratch_dir, "in")
    os.makedirs(folder)
    log = late_and_unrelated_files(spark, folder, kind)
    out, store = os.path.join(scratch_dir, "timeline"), os.path.join(scratch_dir, "store")
    aggregates.start_timeline(stream_raw_requests(spark, folder, 1), out, out + "-cp", "1 hour", kind).awaitTermination()
    found = aggregates.read_timeline(spark, out, kind).orderBy("bucket_ts").collect()
    assert [(r.bucket_ts.hour, r.request_count) for r in found] == [(4, 3), (9, 3)]
    spec = boards.users_board(golden_registry(spark), "hour", 5) if kind == "key" else boards.anonymous_board("hour", 5)
    boards.start_board(stream_raw_requests(spark, folder, 1), store, store + "-cp", spec, "hour").awaitTermination()
    assert boards.read_current_report(spark, store).collect() == []
    assert log.count() == 4


def test_edit_stream_survives_a_batch_of_rejects(spark, scratch_dir):
    folder, store = os.path.join(scratch_dir, "edits"), os.path.join(scratch_dir, "store")
    os.makedirs(folder)
    # Made-up edits: one that is no JSON, then a valid one.
    for i, body in enumerate(["{", '{"id": 1, "name": "New"}']):
        frame = spark.createDataFrame([(i, at("10:00:00"), body)], schemas.KEY_EDITS)
        pq.write_table(frame.toArrow(), os.path.join(folder, f"part-{i}.parquet"))
        stream_registry.start_key_edits(stream_key_edits(spark, folder, 1), store, store + "-cp").awaitTermination()
        names = [r.name for r in stream_registry.read_registry_snapshot(golden_registry(spark), store).collect()]
        assert names == [["", "New"][i]]
    assert [r.reason for r in stream_registry.read_rejected(spark, store).collect()] == ["invalid_json"]
