"""The approximate top-k keeps its error bound, checked against the exact counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reqlens.operators.dimensions import top_values
from reqlens.operators.heavy_hitters import approx_top_values


def test_bound_holds_under_skew_and_many_values(spark):
    # Made-up skewed traffic: one agent carries about a third of the weight,
    # a few are warm, and thousands are rare, spread over several partitions.
    n = 60_000
    base = spark.range(n, numPartitions=8)
    agent = (F.when(F.col("id") % 3 == 0, F.lit("hot/1"))
             .when(F.col("id") % 7 == 0, F.concat(F.lit("warm/"), (F.col("id") % 5).cast("string")))
             .otherwise(F.concat(F.lit("rare/"), (F.col("id") % 4999).cast("string"))))
    rows = base.select(agent.alias("user_agent"), ((F.col("id") % 4) + 1).alias("weight"),
                       F.lit(dt.datetime(2025, 1, 1)).alias("ts"))
    eps, k = 0.01, 10
    exact = {r.user_agent: r.request_count for r in top_values(rows, "user_agent", 10_000).collect()}
    total = sum(exact.values())
    approx = approx_top_values(rows, "user_agent", k, eps).collect()
    assert len(approx) <= k
    counts = sorted(exact.values(), reverse=True)
    e_k = counts[k - 1]
    got = {r.user_agent: r.request_count for r in approx}
    for a, c in got.items():
        assert abs(c - exact[a]) <= eps * total
        assert exact[a] >= e_k - 2 * eps * total
    for a, e in exact.items():
        if e >= e_k + 2 * eps * total:
            assert a in got
    assert [r.request_count for r in approx] == sorted((r.request_count for r in approx), reverse=True)


def test_exact_when_values_fit_the_summary(spark):
    rows = spark.createDataFrame([("a", 3), ("b", 2), ("a", 1), ("", 9), ("c", 0)], "user_agent string, weight long")
    assert [tuple(r) for r in approx_top_values(rows, "user_agent", 5, 0.1).collect()] == [("a", 4), ("b", 2)]
