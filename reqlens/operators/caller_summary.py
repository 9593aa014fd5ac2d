"""Hourly summaries of callers that answer for any span of whole hours: requests, distinct addresses, latencies.

Sums alone can't be turned into percentiles or distinct counts, so a summary holds two things that can be merged:

* a HyperLogLog sketch of the addresses;
* the latencies as weighted points. Latencies next to each other are replaced by their largest one, as long as they
  hold less than 2 / ``POINTS`` of the hour's requests together. So the rank of any latency is off by less than that
  share in each hour, and by no more over all hours and loads of a window, as errors and requests add up alike.

Each load stores its own summaries, and reading merges them. So late rows join the summaries of their hour, and a
load that is repeated replaces its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reqlens.functions.measures import weight_sum
from reqlens.functions.timecols import date_of_micros, floor_time, instant, to_micros, utc_date
from reqlens.operators.endpoints import PERCENTILES, weighted_percentiles
from reqlens.operators.rollup import HOUR_MICROS, scope_columns
from reqlens.sources.parts import read_parts, write_part

POINTS = 1_000
#: Log2 of the sketch's counters; its standard error is 0.8 percent.
SKETCH_SIZE = 14
KEYS = ["hour_start", "scope_kind", "scope"]
SUMMARIES = T.StructType([
    T.StructField("hour_start", T.TimestampType()),
    T.StructField("scope_kind", T.StringType()),
    T.StructField("scope", T.StringType()),
    T.StructField("request_count", T.LongType()),
    T.StructField("addresses", T.BinaryType()),
    T.StructField("latencies", T.ArrayType(T.StructType([
        T.StructField("response_ms", T.DoubleType()), T.StructField("weight", T.LongType())]))),
    T.StructField("hour_date", T.DateType()),
])


def _latency_points(rows: DataFrame) -> DataFrame:
    """The latencies of each caller and hour as at most 3 x ``POINTS`` weighted values, sorted.

    A latency with 1 / ``POINTS`` of the weight or more stays on its own.
    """
    values = (rows.where("response_ms IS NOT NULL AND weight > 0").groupBy(*KEYS, "response_ms")
              .agg(F.sum("weight").alias("weight")))
    caller = Window.partitionBy(*KEYS)
    share = POINTS / F.sum("weight").over(caller)
    slots = values.withColumns({"_slot": F.ceil(F.sum("weight").over(caller.orderBy("response_ms")) * share),
                                "_own": F.when(F.col("weight") * share >= 1, F.col("response_ms"))})
    points = slots.groupBy(*KEYS, "_slot", "_own").agg(
        F.max("response_ms").alias("response_ms"), F.sum("weight").alias("weight"))
    return points.groupBy(*KEYS).agg(F.array_sort(F.collect_list(F.struct("response_ms", "weight"))).alias("latencies"))


def hourly_summaries(requests: DataFrame) -> DataFrame:
    """One row per hour and caller (a key, an anonymous bucket, or all others) with what a window can merge."""
    rows = requests.withColumns({"hour_start": floor_time(F.col("ts"), 3600), **scope_columns()})
    address = F.nullif(F.col("ip"), F.lit(""))
    counts = rows.groupBy(*KEYS).agg(weight_sum().alias("request_count"),
                                     F.hll_sketch_agg(address, SKETCH_SIZE).alias("addresses"))
    return counts.join(_latency_points(rows), KEYS, "left").withColumn("hour_date", utc_date(F.col("hour_start")))


def write_summaries(summaries: DataFrame, path: str, load: str) -> None:
    """Add the summaries of one load to the table at ``path``; the same load replaces its earlier ones."""
    write_part(summaries, path, load, "hour_date")


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries of all loads; an hour and caller may have one from each."""
    return read_parts(spark, path, SUMMARIES)


def _whole_hour(moment) -> int:
    micros = to_micros(moment)
    if micros % HOUR_MICROS:
        raise ValueError(f"{moment!r} is not a whole UTC hour")
    return micros


def caller_window_summary(summaries: DataFrame, start=None, end=None) -> DataFrame:
    """Requests, distinct addresses and latency percentiles of each caller in ``start <= ts < end``, both whole hours.

    Requests are exact. Percentiles are off by less than 2 / ``POINTS`` in rank, and NULL without any latency.
    """
    if start is not None:
        lowest = _whole_hour(start)
        summaries = summaries.where((F.col("hour_start") >= instant(lowest)) & (F.col("hour_date") >= date_of_micros(lowest)))
    if end is not None:
        highest = _whole_hour(end)
        summaries = summaries.where((F.col("hour_start") < instant(highest)) & (F.col("hour_date") <= date_of_micros(highest)))
    caller = F.struct("scope_kind", "scope").alias("caller")
    totals = summaries.groupBy(caller).agg(
        F.sum("request_count").alias("request_count"),
        F.hll_sketch_estimate(F.hll_union_agg("addresses")).alias("ip_count"))
    points = summaries.select(caller, F.inline("latencies")).groupBy("caller", "response_ms").agg(
        F.sum("weight").alias("weight"))
    found = weighted_percentiles(points, "caller", "response_ms", "weight")
    return totals.join(found, "caller", "left").select(
        "caller.*", "request_count", "ip_count", *[F.col(f"p{p}").alias(f"p{p}_ms") for p in PERCENTILES])
