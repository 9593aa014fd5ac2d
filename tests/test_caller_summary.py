"""Windows served from stored summaries against the rows themselves."""

from __future__ import annotations

import bisect
import os
import random
from collections import defaultdict

import pytest

from reqlens import jobs
from reqlens.operators import caller_summary as summary
from reqlens.sources.request_log import normalize_requests
from tests.conftest import data_dir
from tests.fixtures import at, raw_frame

QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def check(found, log) -> None:
    callers = defaultdict(list)
    for r in log.select(*[c.alias(n) for n, c in summary.scope_columns().items()], "ip", "response_ms", "weight").collect():
        callers[r.scope_kind, r.scope].append(r)
    assert {(r.scope_kind, r.scope) for r in found} == callers.keys() and len(found) == len(callers)
    for r in found:
        rows = callers[r.scope_kind, r.scope]
        assert r.request_count == sum(x.weight for x in rows)
        addresses = len({x.ip for x in rows} - {""})
        assert abs(r.ip_count - addresses) <= max(1, 0.05 * addresses)
        timed = sorted((x.response_ms, x.weight) for x in rows if x.weight > 0 and x.response_ms is not None)
        total = sum(w for _, w in timed)
        for name, p in QUANTILES.items():
            if not timed:
                assert r[name] is None
                continue
            low, high = (bisect.bisect_left(timed, (r[name], side)) for side in (0, float("inf")))
            assert timed[0][0] <= r[name] <= timed[-1][0]
            assert sum(w for _, w in timed[:low]) <= (p + 0.005) * total
            assert sum(w for _, w in timed[:high]) >= (p - 0.005) * total


@pytest.mark.parametrize("start, end", [(None, None), ("2025-06-03 05:00:00", "2025-06-05 00:00:00")])
def test_sample_log_in_many_loads(spark, scratch_dir, start, end):
    log = jobs.requests(spark, os.path.join(data_dir(), "sf0.01"))
    for i, part in enumerate(log.randomSplit([0.5, 0.3, 0.2], seed=1)):
        for _ in range(2 if i == 0 else 1):  # the first load is repeated
            summary.write_summaries(summary.hourly_summaries(part), scratch_dir, str(i))
    found = summary.caller_window_summary(summary.read_summaries(spark, scratch_dir), start, end).collect()
    check(found, log.where(f"ts >= '{start}' AND ts < '{end}'") if start else log)


def test_busy_caller_with_heavy_and_tied_latencies(spark, scratch_dir):
    rng = random.Random(4)
    rows = [(f"{rng.choice((10, 11))}:{rng.randrange(60):02}:00", "k", "k_200", f"10.0.{rng.randrange(40)}.{rng.randrange(250)}",
             "/", "", "", rng.choice((7.0, rng.lognormvariate(3, 2), None)), 200.0, rng.choice((0, 1, 1, 100)))
            for _ in range(20_000)]
    log = normalize_requests(raw_frame(spark, rows))
    stored = summary.hourly_summaries(log)
    assert max(len(r.latencies) for r in stored.collect()) <= 3 * summary.POINTS
    check(summary.caller_window_summary(stored).collect(), log)


def test_empty_tables_and_partial_hours(spark, scratch_dir):
    nothing = summary.read_summaries(spark, os.path.join(scratch_dir, "none"))
    assert summary.caller_window_summary(nothing).collect() == []
    with pytest.raises(ValueError):
        summary.caller_window_summary(nothing, start=at("10:30:00"))
