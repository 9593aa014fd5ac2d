"""Replay the hourly keyed leaderboard at every whole hour of a range.

Each row belongs to exactly one hourly window ``(H - 1h, H]``: H is ``ts``
rounded up to the hour. So every board of the range comes from one
aggregation keyed by (H, api_key) and one per-hour top-k, instead of one
query per hour.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reqlens.functions.measures import (latency_sum, mean_latency, success_rate, success_weight,
                                        weight_sum)
from reqlens.functions.timecols import (MICROS_PER_SECOND, ceil_time, date_of_micros, instant, to_micros,
                                        utc_date)
from reqlens.operators.window import check_k, keyed
from reqlens.sources import schemas
from reqlens.sources.parts import read_parts, write_part

HOUR = 3_600


def _whole_hour(value) -> int:
    micros = to_micros(value)
    if micros % (HOUR * MICROS_PER_SECOND):
        raise ValueError(f"{value!r} is not a whole UTC hour")
    return micros


def backfill_top_users(log: DataFrame, start, end, k: int = 10) -> DataFrame:
    """Rows (as_of, rank, api_key, measures) for every whole hour start <= as_of <= end."""
    k = check_k(k)
    lo, hi = _whole_hour(start), _whole_hour(end)
    if hi < lo:
        raise ValueError("end must not be before start")
    rows = keyed(log).where((F.col("ts") > instant(lo - HOUR * MICROS_PER_SECOND)) & (F.col("ts") <= instant(hi)))
    if "event_date" in log.columns:
        rows = rows.where(F.col("event_date").between(
            F.lit(date_of_micros(lo - HOUR * MICROS_PER_SECOND)), F.lit(date_of_micros(hi))))
    sums = (rows.withColumn("as_of", ceil_time(F.col("ts"), HOUR))
            .groupBy("as_of", "api_key")
            .agg(weight_sum().alias("n"), latency_sum().alias("latency"), success_weight().alias("ok")))
    order = Window.partitionBy("as_of").orderBy(F.col("n").desc(), F.col("api_key").asc())
    top = sums.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.select(
        "as_of", "rank", "api_key",
        F.col("n").alias("request_count"),
        mean_latency(F.col("latency"), F.col("n")).alias("avg_response_ms"),
        success_rate(F.col("ok"), F.col("n")).alias("success_rate"),
    )


def write_backfill(history: DataFrame, path: str, start, end) -> None:
    """Store the replay of all whole hours ``start <= H <= end``, partitioned by the UTC date of as_of.

    Each replay is a part of its own and lists its hours, also those without traffic, so it replaces exactly these.
    """
    lo, hi = _whole_hour(start), _whole_hour(end)
    step = HOUR * MICROS_PER_SECOND
    hours = history.sparkSession.range(lo, hi + step, step).select(F.timestamp_micros("id").alias("as_of"))
    rows = history.unionByName(hours, allowMissingColumns=True).withColumn("as_of_date", utc_date(F.col("as_of")))
    write_part(rows.repartition("as_of_date"), path, f"{time.time_ns():020}", "as_of_date", sort=("as_of", "rank"))


def read_backfill(spark: SparkSession, path: str) -> DataFrame:
    """The stored history, each hour as its latest replay found it; hours without keyed traffic have no rows."""
    stored = read_parts(spark, path, T.StructType([*schemas.BOARD_HISTORY.fields, T.StructField("part", T.StringType())]))
    latest = stored.groupBy("as_of").agg(F.max("part").alias("part"))
    return stored.join(latest, ["as_of", "part"]).where("rank IS NOT NULL").select(*schemas.BOARD_HISTORY.names)
