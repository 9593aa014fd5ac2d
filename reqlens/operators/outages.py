"""When API endpoints were failing, and whom it hit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reqlens.functions.measures import success_rate
from reqlens.functions.timecols import floor_time
from reqlens.operators.endpoints import endpoint_of
from reqlens.operators.usage import between

INTERVAL_SECONDS = 300
#: An endpoint fails in an interval when fewer percent of its requests succeed.
LEAST_SUCCESS = 80


def outage_episodes(log: DataFrame, start=None, end=None) -> DataFrame:
    """Runs of adjoining intervals in which an endpoint was failing, in ``start <= ts < end``.

    The log is summed per endpoint, interval and key first. Only these sums are joined to the episodes to count the
    keys with failed requests, so neither a busy endpoint nor a busy key is gathered row by row.
    """
    failed = ~F.coalesce(F.col("status_code").between(200, 299), F.lit(False))
    place = ["endpoint", "interval"]
    sums = (between(log, start, end)
            .groupBy(endpoint_of(F.col("url")).alias("endpoint"), floor_time(F.col("ts"), INTERVAL_SECONDS).alias("interval"),
                     "api_key")
            .agg(F.sum("weight").alias("n"), F.sum(F.when(failed, F.col("weight")).otherwise(0)).alias("failed"),
                 F.max(failed).alias("hit")))
    intervals = sums.groupBy(*place).agg(F.sum("n").alias("n"), F.sum("failed").alias("failed"))
    failing = intervals.where(success_rate(F.col("n") - F.col("failed"), F.col("n")) < LEAST_SUCCESS).select(*place)
    in_order = Window.partitionBy("endpoint").orderBy("interval")
    before = F.unix_seconds("interval") - F.unix_seconds(F.lag("interval").over(in_order))
    begun = F.when(before.isNull() | (before > INTERVAL_SECONDS), F.col("interval")).alias("begun")
    episodes = failing.select(*place, begun).select(
        *place, F.last("begun", ignorenulls=True).over(in_order).alias("started_at"))
    hit = F.when(F.col("hit") & (F.col("api_key") != ""), F.col("api_key"))
    return (sums.join(episodes, place).groupBy("endpoint", "started_at")
            .agg(F.timestamp_add("SECOND", F.lit(INTERVAL_SECONDS), F.max("interval")).alias("ended_at"),
                 F.sum("n").alias("request_count"), F.sum("failed").alias("failed_request_count"),
                 F.count_distinct(hit).alias("key_count")))
