"""Approximate top-k of a high-cardinality dimension with a bounded error.

Each input partition keeps a weighted Misra-Gries summary of at most
``ceil(1/eps)`` counters (a mergeable summary). A counter under-counts its
value by at most ``eps * T_p``, where ``T_p`` is the partition's weight, so
after Spark sums the summaries per value the estimate ``c`` of a value with
exact count ``e`` satisfies ``e - eps * T <= c <= e``. Only the summaries are
shuffled: at most ``ceil(1/eps)`` rows per partition instead of one row per
distinct value, which is what makes very high cardinality cheap.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reqlens.operators.window import check_k, trailing_window

DEFAULT_EPS = 0.001

_SUMMARY = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("weight", T.LongType()),
])


def _summarise(capacity: int):
    """Per-partition weighted Misra-Gries over Arrow batches of (value, weight)."""

    def run(batches):
        import pandas as pd

        summary = None
        for pdf in batches:
            counts = pdf.groupby("value", sort=False)["weight"].sum()
            summary = counts if summary is None else summary.add(counts, fill_value=0)
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        if summary is not None and len(summary):
            yield pd.DataFrame({"value": summary.index.astype(object),
                                "weight": summary.to_numpy().astype("int64")})

    return run


def approx_top_values(rows: DataFrame, dim: str, k: int = 10, eps: float = DEFAULT_EPS) -> DataFrame:
    """At most k values of ``dim`` by estimated weight, each within ``eps * T`` of exact."""
    k = check_k(k)
    if not (0 < eps < 1):
        raise ValueError("eps must be between 0 and 1")
    capacity = math.ceil(1 / eps)
    items = (rows.where((F.col(dim) != "") & (F.col("weight") > 0))
             .select(F.col(dim).alias("value"), F.col("weight")))
    summaries = items.mapInPandas(_summarise(capacity), schema=_SUMMARY)
    merged = summaries.groupBy("value").agg(F.sum("weight").alias("request_count"))
    top = merged.orderBy(F.col("request_count").desc(), F.col("value").asc()).limit(k)
    return top.select(F.col("value").alias(dim), "request_count")


def approx_top_agents(log: DataFrame, as_of, period="hour", k: int = 10, eps: float = DEFAULT_EPS) -> DataFrame:
    return approx_top_values(trailing_window(log, as_of, period), "user_agent", k, eps)


def approx_top_referrers(log: DataFrame, as_of, period="hour", k: int = 10, eps: float = DEFAULT_EPS) -> DataFrame:
    return approx_top_values(trailing_window(log, as_of, period), "referrer", k, eps)
