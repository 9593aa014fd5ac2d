"""Incrementally maintained additive aggregates: timelines and the hourly rollup.

Each micro-batch stores its own sums per time bucket and group under its batch
id, and reading adds them. There is no streaming state to outgrow memory and no
watermark to drop late rows: a late row adds to its bucket, nothing stored is
rewritten, and a repeated batch replaces its own sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reqlens.functions.measures import latency_sum, mean_latency, weight_sum
from reqlens.functions.timecols import floor_time, utc_date
from reqlens.operators.rollup import hourly_usage_rollup, write_rollup
from reqlens.operators.window import anonymous, keyed
from reqlens.sources import schemas
from reqlens.sources.parts import read_parts, write_part
from reqlens.sources.request_log import normalize_requests

GRAINS = {"5 minutes": 300, "1 hour": 3600}
# Rows of a timeline, and the columns that its sums are grouped by besides the time.
SCOPES = {
    "all": (lambda rows: rows, []),
    "key": (keyed, ["api_key", "status_code"]),
    "bucket": (lambda rows: anonymous(rows).where(F.col("bucket").isNotNull()), ["bucket", "status_code"]),
}


def _start(raw_stream: DataFrame, write, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = (raw_stream.writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: write(normalize_requests(batch), batch_id)))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_timeline(raw_stream: DataFrame, table_path: str, checkpoint: str, grain="5 minutes", scope: str = "all",
                   trigger: dict | None = None) -> StreamingQuery:
    """Keep a timeline table current: scope 'all', 'key' (per api_key and status) or 'bucket'."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {sorted(GRAINS)}")
    if scope not in SCOPES:
        raise ValueError(f"scope must be one of {sorted(SCOPES)}")
    select, keys = SCOPES[scope]

    def write(requests: DataFrame, batch_id: int) -> None:
        sums = (select(requests).groupBy(floor_time(F.col("ts"), GRAINS[grain]).alias("bucket_ts"), *keys)
                .agg(weight_sum().alias("request_count"), latency_sum().alias("latency_sum")))
        write_part(sums.withColumn("bucket_date", utc_date(F.col("bucket_ts"))), table_path, batch_id, "bucket_date")

    return _start(raw_stream, write, checkpoint, trigger)


def read_timeline(spark: SparkSession, table_path: str, scope: str = "all") -> DataFrame:
    """The maintained timeline with the rounded mean latency; each bucket and group appears once."""
    keys = SCOPES[scope][1]
    schema = T.StructType([T.StructField("bucket_ts", T.TimestampType()), *[schemas.REQUESTS[k] for k in keys],
                           T.StructField("request_count", T.LongType()), T.StructField("latency_sum", T.DoubleType())])
    sums = read_parts(spark, table_path, schema).groupBy("bucket_ts", *keys).agg(
        F.sum("request_count").alias("request_count"), F.sum("latency_sum").alias("latency_sum"))
    return sums.select("bucket_ts", *keys, "request_count",
                       mean_latency(F.col("latency_sum"), F.col("request_count")).alias("avg_response_ms"))


def start_hourly_rollup(raw_stream: DataFrame, table_path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Maintain the hourly rollup (see ``reqlens.operators.rollup.read_rollup``), however late rows arrive."""
    def write(requests: DataFrame, batch_id: int) -> None:
        write_rollup(hourly_usage_rollup(requests), table_path, batch_id)

    return _start(raw_stream, write, checkpoint, trigger)
