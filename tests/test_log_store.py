"""The store of log, quarantine and rollup: any cut into loads, broken and repeated loads, merged parts."""

from __future__ import annotations

import os
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from reqlens import jobs
from reqlens.operators import log_store, rollup
from reqlens.sources import request_log
from reqlens.sources import tables as t
from reqlens.streaming.ingest import start_store
from reqlens.streaming.sources import stream_raw_requests
from tests.conftest import data_dir
from tests.fixtures import GOLDEN_ROWS, raw_frame
from tests.oracle import spark_rows


def raw_log(spark, scale="sf0.001"):
    return t.read_raw_requests(spark, t.table_path(os.path.join(data_dir(), scale), "request_log"))


def rows(df):
    return Counter(spark_rows(df)[1])


def contents(spark, store):
    return [rows(read(spark, store)) for read in (log_store.read_requests, log_store.read_quarantine, log_store.read_rollup)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("order", [(0, 1), (3, 1, 3, 0, 2)])
def test_any_cut_into_loads_gives_the_same_tables(spark, scratch_dir, scale, order):
    raw = raw_log(spark, scale)
    cut = request_log.deliveries(raw, len(set(order)))
    added = [log_store.load_requests(cut[i], scratch_dir, f"load-{i}") for i in order]
    assert added == [i not in order[:at] for at, i in enumerate(order)]
    log, quarantine, sums = contents(spark, scratch_dir)
    whole = request_log.normalize_requests(raw)
    assert log == rows(whole)
    assert sums == rows(rollup.hourly_usage_rollup(whole))
    assert quarantine == rows(request_log.invalid_request_rows(raw).withColumn(
        "event_date", F.to_date("timestamp")))


def test_a_load_that_breaks_off_shows_in_no_table(spark, scratch_dir, monkeypatch):
    raw = raw_frame(spark, GOLDEN_ROWS)
    first, second = raw.where("blob1 = 'kA'"), raw.where("blob1 <> 'kA'")
    log_store.load_requests(first, scratch_dir, "first")
    before = contents(spark, scratch_dir)
    monkeypatch.setattr(log_store, "hourly_usage_rollup", lambda requests: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        log_store.load_requests(second, scratch_dir, "second")
    monkeypatch.undo()
    assert contents(spark, scratch_dir) == before
    assert log_store.load_requests(second, scratch_dir, "second")
    assert contents(spark, scratch_dir)[0] == rows(request_log.normalize_requests(raw))


def test_one_of_two_simultaneous_writers_adds_a_load(spark, scratch_dir):
    raw = raw_frame(spark, GOLDEN_ROWS)
    with ThreadPoolExecutor(3) as pool:
        added = list(pool.map(lambda _: log_store.load_requests(raw, scratch_dir, "same"), range(3)))
    assert sorted(added) == [False, False, True]
    assert log_store.read_requests(spark, scratch_dir).count() == len(GOLDEN_ROWS)


def test_merging_parts_changes_no_row_for_readers_and_later_loads(spark, scratch_dir):
    cut = request_log.deliveries(raw_log(spark), 4)
    for i in range(3):
        log_store.load_requests(cut[i], scratch_dir, f"load-{i}")
    before = contents(spark, scratch_dir)
    early = log_store.read_requests(spark, scratch_dir)
    assert log_store.compact(spark, scratch_dir)
    assert contents(spark, scratch_dir) == before and rows(early) == before[0]
    parts = log_store.parts_per_date(spark, scratch_dir)
    assert {r.parts for r in parts.collect()} == {1}
    assert not log_store.load_requests(cut[1], scratch_dir, "load-1")
    assert contents(spark, scratch_dir) == before
    assert log_store.load_requests(cut[3], scratch_dir, "load-3")
    assert contents(spark, scratch_dir)[0] == rows(request_log.normalize_requests(raw_log(spark)))
    assert log_store.compact(spark, scratch_dir) and log_store.compact(spark, scratch_dir)
    assert contents(spark, scratch_dir)[0] == rows(request_log.normalize_requests(raw_log(spark)))


def test_a_replayed_batch_adds_nothing_after_a_merge(spark, scratch_dir):
    landing, store = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "store")
    raw_frame(spark, GOLDEN_ROWS).repartition(3).write.parquet(landing)
    for run in ("first", "replayed"):
        stream = stream_raw_requests(spark, landing, max_files_per_trigger=1)
        start_store(stream, store, os.path.join(scratch_dir, run), "api").awaitTermination()
        assert log_store.read_requests(spark, store).count() == len(GOLDEN_ROWS)
        log_store.compact(spark, store)
    assert {r.parts for r in log_store.parts_per_date(spark, store).collect()} == {1}


def test_empty_loads_and_stores(spark, scratch_dir):
    assert log_store.daily_totals(spark, scratch_dir).collect() == []
    assert log_store.compact(spark, scratch_dir)
    log_store.load_requests(raw_frame(spark, []), scratch_dir, "nothing")
    assert log_store.daily_totals(spark, scratch_dir).collect() == []
    with pytest.raises(ValueError):
        log_store.load_requests(raw_frame(spark, []), scratch_dir, "../elsewhere")


def test_compaction_job_reports_rows_and_parts(spark):
    tables = os.path.join(data_dir(), "sf0.001")
    found = jobs.compact_request_log(spark, tables).collect()
    whole = jobs.requests(spark, tables).agg(F.count("*"), F.sum("weight")).first()
    assert (sum(r.row_count for r in found), sum(r.request_count for r in found)) == tuple(whole)
    assert all(r.parts_after <= r.parts_before and (r.parts_after == 1) for r in found)
    assert max(r.parts_before for r in found) > 1


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_expired_dates_keep_their_totals_only(spark, scratch_dir, order):
    cut = request_log.deliveries(raw_log(spark), 3)
    for i in order:
        log_store.load_requests(cut[i], scratch_dir, f"load-{i}")
        log_store.expire(spark, scratch_dir, keep_days=2)
    log_store.compact(spark, scratch_dir)
    whole = request_log.normalize_requests(raw_log(spark))
    last = whole.agg(F.date_sub(F.max("event_date"), 2)).first()[0]
    kept = whole.where(F.col("event_date") > last)
    assert contents(spark, scratch_dir)[0] == rows(kept)
    assert contents(spark, scratch_dir)[2] == rows(rollup.hourly_usage_rollup(whole))
    assert log_store.read_quarantine(spark, scratch_dir).where(F.col("event_date") <= last).isEmpty()
    found = {r.event_date: r for r in log_store.retained_totals(spark, scratch_dir, 2).collect()}
    assert found.keys() == {r[0] for r in whole.select("event_date").distinct().collect()}
    assert all(r.expired == (d <= last) == (r.row_count == 0) for d, r in found.items())
