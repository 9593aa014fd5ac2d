"""Endpoint health, locations at request time and registry history, on rows that are made up for the tests."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict

from pyspark.sql import functions as F

from reqlens import jobs
from reqlens.operators import endpoints, geo
from reqlens.operators.history import latest_before
from reqlens.operators.registry_history import registry_history, registry_versions
from reqlens.sources import schemas
from reqlens.sources.request_log import normalize_requests
from tests.conftest import data_dir
from tests.fixtures import at, raw_frame


def test_percentiles_equal_those_of_rows_repeated_by_weight(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "a", "a", "b", "c"]), rng.choice([-1.0, 0.0, 5.0, 5.001, rng.lognormvariate(5, 2)]),
             rng.randint(1, 40)) for _ in range(3000)] + [("one", 7.5, 3)]
    repeated = defaultdict(list)
    for key, value, weight in rows:
        repeated[key] += [value] * weight
    sums = spark.createDataFrame(rows, "k string, v double, w long").groupBy("k", "v").agg(F.sum("w").alias("w"))
    found = endpoints.weighted_percentiles(sums, "k", "v", "w").collect()
    for r in found:
        values = sorted(repeated[r.k])
        assert (r.p50, r.p95, r.p99) == tuple(values[math.ceil(len(values) * p / 100) - 1] for p in (50, 95, 99))
    assert len(found) == 4


def test_endpoints_of_odd_urls(spark):
    urls = ["/works/W1?x=/y", "//works", "works#/a", "", "/", "?a/b", "/Works/", "/a b/c", "#x", "/%2Fa"]
    log = normalize_requests(raw_frame(spark, [("10:00:00", "k", "k_200", "", u, "", "", float("nan"), 200.0, 2) for u in urls]))
    found = {r.endpoint: (r.request_count, r.success_rate, r.p50_ms) for r in endpoints.endpoint_health(log).collect()}
    assert found == {"works": (6, 100.0, None), "": (8, 100.0, None), "Works": (2, 100.0, None), "a b": (2, 100.0, None),
                     "%2Fa": (2, 100.0, None)}
    assert endpoints.endpoint_health(log, "2024-01-03").collect() == []


def test_latest_event_before_each_row_equals_brute_force(spark):
    rng = random.Random(6)
    times = [f"{h:02}:{m:02}:00" for h in range(24) for m in range(0, 60, 5)]
    rows = [(rng.choice(["hot", "hot", "x", "y", "", None]), at(rng.choice(times)), i) for i in range(800)]
    events = [(k, at(t), f"{k}{t}") for k in ("hot", "x", "z") for t in rng.sample(times, {"hot": 60}.get(k, 4))]
    found = latest_before(spark.createDataFrame(rows, "k string, ts timestamp, i int"),
                          spark.createDataFrame(events, "k string, seen timestamp, v string"), "k", "seen", "last").collect()
    expected = {i: max(((t, v) for key, t, v in events if key == k and t <= ts), default=(None, None))[1] for k, ts, i in rows}
    assert {r.i: r["last"] and r["last"].v for r in found} == expected and len(found) == len(rows)


def test_locations_of_one_moment_and_failed_answers(spark):
    answers = [("1", "success", "US", None, "b", "10:00:00"), ("1", "success", "US", "", "c", "10:00:00"),
               ("1", "success", None, "", "a", "10:00:00"), ("1", "fail", None, None, None, "11:00:00"),
               ("1", "success", "DE", "x", "y", "12:30:00"), ("", "success", "DE", "x", "y", "09:00:00")]
    lookups = spark.createDataFrame([(*a[:5], at(a[5])) for a in answers],
                                    "ip string, status string, country_code string, region_name string, city string, fetched_at timestamp")
    log = normalize_requests(raw_frame(spark, [(t, "k", "k_200", ip, "", "", "", 1.0, 200.0, 1) for t, ip in [
        ("09:59:59", "1"), ("10:00:00", "1"), ("12:29:59", "1"), ("12:30:00", "1"), ("12:30:00", "1"), ("13:00:00", "")]]))
    found = geo.locate_requests(log, lookups).orderBy("ts").collect()
    assert [(r.country_code, r.region_name, r.city) for r in found] == [
        (None, None, None), ("US", "", "c"), ("US", "", "c"), ("DE", "x", "y"), ("DE", "x", "y"), (None, None, None)]


def test_versions_and_their_traffic(spark):
    keys = [(1, "a", "Ann", 5), (2, "a", "Ann", 5), (3, "b", None, None), (4, "", "x", 1)]
    registry = spark.createDataFrame([(i, k, "", n, "", False, m, 1, None, None, None, False) for i, k, n, m in keys], schemas.REGISTRY)
    bodies = [("10:00:00", '{"id": 2, "name": "Ben"}'), ("10:00:00", '{"id": 2, "name": "Bo", "max_per_second": 9}'),
              ("11:00:00", '{"id": 2, "name": "Bo"}'), ("12:00:00", '{"id": 2, "name": null}'), ("12:00:00", '{"id": 9, "name": "x"}'),
              ("13:00:00", '{"id": {"a": 1}, "name": "x"}'), ("13:00:00", "no JSON"), ("09:00:00", '{"id": 3, "max_per_second": null}')]
    edits = spark.createDataFrame([(i, at(t), b) for i, (t, b) in enumerate(bodies)], schemas.KEY_EDITS)
    log = normalize_requests(raw_frame(spark, [(t, k, "i", "", "", "", "", 1.0, 200.0, w) for t, k, w in [
        ("09:59:59", "a", 1), ("10:00:00", "a", 2), ("10:00:00", "a", 3), ("11:59:59", "a", 4), ("12:00:00", "a", 7), ("08:00:00", "b", 8),
        ("08:00:00", "", 9), ("08:00:00", "unknown", 9)]]))
    found = registry_history(registry_versions(registry, edits), log).collect()
    got = {(r.id, r.name, r.max_per_second, r.valid_from and r.valid_from.hour, r.valid_to and r.valid_to.hour,
            r.request_count, r.peak_per_second) for r in found}
    assert got == {(1, "Ann", 5, None, None, 0, 0), (2, "Ann", 5, None, 10, 1, 1), (2, "Bo", 9, 10, 12, 9, 5),
                   (2, None, 9, 12, None, 7, 7), (3, None, None, None, None, 8, 8), (4, "x", 1, None, None, 0, 0)}
    assert len(found) == len(got)


def test_last_versions_equal_the_edited_registry(spark):
    for scale in ("sf0.01", "odd"):
        tables = os.path.join(data_dir(), scale)
        found = jobs.registry_history(spark, tables)
        last = {(r.id, r.name, r.max_per_second) for r in found.where("valid_to IS NULL").collect()}
        assert last == {(r.id, r.name, r.max_per_second) for r in jobs.apply_key_edits(spark, tables).collect()}
        known = {r.api_key for r in jobs.api_keys(spark, tables).where("api_key <> ''").collect()}
        sent = jobs.all_requests(spark, tables).groupBy("api_key").agg(F.sum("weight").alias("n")).collect()
        assert found.agg(F.sum("request_count")).first()[0] == sum(r.n for r in sent if r.api_key in known)
