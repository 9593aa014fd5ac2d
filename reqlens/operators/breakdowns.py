"""Requests per HTTP status for one key or one bucket, with each status's share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reqlens.functions.labels import outcome, status_class, status_label
from reqlens.functions.measures import pct, ratio, weight_sum
from reqlens.operators.window import scoped, sorted_small


def breakdown_of(rows: DataFrame) -> DataFrame:
    """Per status (NULL is one group): count and percentage of the scope's total.

    The share uses an unpartitioned window, which is safe here: it runs after
    the aggregation, over one row per distinct status.
    """
    return shares(rows.groupBy("status_code").agg(weight_sum().alias("request_count")))


def shares(counts: DataFrame) -> DataFrame:
    """Add each status's percentage of the total to per-status counts, largest first."""
    total = F.sum("request_count").over(Window.partitionBy())
    out = counts.select("status_code", "request_count", pct(ratio(F.col("request_count"), total)).alias("percentage"))
    return sorted_small(out, F.col("request_count").desc(), F.col("status_code").asc())


def user_status_breakdown(log: DataFrame, api_key: str, as_of, period="hour") -> DataFrame:
    return breakdown_of(scoped(log, as_of, period, api_key=api_key))


def bucket_status_breakdown(log: DataFrame, bucket: str, as_of, period="hour") -> DataFrame:
    return breakdown_of(scoped(log, as_of, period, bucket=bucket))


def status_labels(breakdown: DataFrame) -> DataFrame:
    """Add the reason phrase, status class and outcome of each status."""
    s = F.col("status_code")
    return breakdown.withColumns({
        "status_label": status_label(s),
        "status_class": status_class(s),
        "outcome": outcome(s),
    })
