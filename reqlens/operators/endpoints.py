"""Health of each API endpoint: traffic, success rate and exact latency percentiles.

A weighted percentile needs the running weight over an endpoint's sorted latencies. One endpoint may hold half of
the log, so its latencies are never sorted in one task. They are summed per distinct value first and cut into narrow
bands; running sums over the bands tell which band holds each percentile, and only the values of these are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqlens.functions.measures import success_rate
from reqlens.operators.usage import between

PERCENTILES = (50, 95, 99)
#: Bands for each factor of e in latency; neighbouring bands differ by a thousandth.
BANDS = 1_000


def endpoint_of(url: Column) -> Column:
    """The first non-empty piece of a URL's path, as written; '' if there is none."""
    return F.regexp_extract(url, r"^/*([^/?#]*)", 1)


def _band(latency: Column) -> Column:
    """A whole number that never falls as the latency rises."""
    return F.floor(F.signum(latency) * F.log1p(F.abs(latency)) * BANDS)


def weighted_percentiles(sums: DataFrame, key: str, value: str, weight: str, percentiles=PERCENTILES) -> DataFrame:
    """For each ``key``, the smallest value that at least p percent of the weight does not exceed, as ``p<p>``.

    ``sums`` has one row per key and value, neither of them null, with a positive weight.
    """
    sums = sums.withColumn("_band", _band(F.col(value)))
    bands = sums.groupBy(key, "_band").agg(F.sum(weight).alias("_weight"))
    of_key = Window.partitionBy(key)
    bands = bands.select(key, "_band", "_weight", F.sum("_weight").over(of_key).alias("_total"),
                         F.sum("_weight").over(of_key.orderBy("_band")).alias("_until"))
    wanted = F.filter(F.array(*map(F.lit, percentiles)), lambda p: (
        (F.col("_until") * 100 >= F.col("_total") * p)
        & ((F.col("_until") - F.col("_weight")) * 100 < F.col("_total") * p)))
    holding = bands.withColumn("_wanted", wanted).where(F.size("_wanted") > 0)
    inside = sums.join(holding, [key, "_band"])
    in_band = Window.partitionBy(key, "_band").orderBy(value)
    reached = F.col("_until") - F.col("_weight") + F.sum(weight).over(in_band)
    steps = inside.select(key, value, "_wanted", "_total", reached.alias("_reached"))
    return steps.groupBy(key).agg(*[
        F.min(F.when(F.array_contains("_wanted", p) & (F.col("_reached") * 100 >= F.col("_total") * p), F.col(value)))
        .alias(f"p{p}") for p in percentiles])


def endpoint_health(log: DataFrame, start=None, end=None) -> DataFrame:
    """Each endpoint's requests, success rate and latency percentiles in ``start <= ts < end``.

    A row counts as often as its weight says. Rows without latency or weight have no part in the percentiles, which
    are NULL for an endpoint that has no other rows.
    """
    weight = F.col("weight")
    ok = F.when(F.col("status_code").between(200, 299), weight).otherwise(0)
    sums = (between(log, start, end).groupBy(endpoint_of(F.col("url")).alias("endpoint"), "response_ms")
            .agg(F.sum("weight").alias("n"), F.sum(ok).alias("ok"), F.sum(F.greatest(weight, F.lit(0))).alias("timed")))
    totals = sums.groupBy("endpoint").agg(F.sum("n").alias("n"), F.sum("ok").alias("ok"))
    timed = sums.where("response_ms IS NOT NULL AND timed > 0").select("endpoint", "response_ms", "timed")
    found = weighted_percentiles(timed, "endpoint", "response_ms", "timed")
    return totals.join(found, "endpoint", "left").select(
        "endpoint", F.col("n").alias("request_count"), success_rate(F.col("ok"), F.col("n")).alias("success_rate"),
        *[F.col(f"p{p}").alias(f"p{p}_ms") for p in PERCENTILES])
