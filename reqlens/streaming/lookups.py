"""Location lookups to make for anonymous client addresses, as the log streams in.

An address needs a lookup when it is seen without a fresh answer and none was asked for within the same time to
live. Which request is the first to need one depends on all earlier ones, and rows may arrive late. So each
micro-batch stores when it saw addresses that no stored answer covers, and the lookups follow from these times in
order. Batches, restarts and late rows can't change them then; a replayed batch replaces its own times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reqlens.operators.geo import DEFAULT_TTL, ttl_micros
from reqlens.operators.history import latest_before
from reqlens.operators.window import anonymous
from reqlens.sources.parts import read_parts, write_part
from reqlens.sources.request_log import normalize_requests

SIGHTINGS = T.StructType([T.StructField("ip", T.StringType()), T.StructField("ts", T.TimestampType())])


def uncovered(requests: DataFrame, lookups: DataFrame, ttl=DEFAULT_TTL) -> DataFrame:
    """``ip, ts``: when anonymous addresses were seen without an answer fetched within ``ttl`` before, of any status."""
    seen = anonymous(requests).where("ip <> ''").select("ip", "ts").distinct()
    fetched = lookups.select("ip", "fetched_at").distinct()
    age = F.unix_micros("ts") - F.unix_micros("answer.fetched_at")
    return latest_before(seen, fetched, "ip", "fetched_at", "answer").where(
        F.col("answer").isNull() | (age >= ttl_micros(ttl))).select("ip", "ts")


def lookups_due(sightings: DataFrame, ttl=DEFAULT_TTL) -> DataFrame:
    """``ip, requested_at``: the first time each address was seen, and the next one ``ttl`` or more after each lookup.

    Repeated times count once. An address's times pass through one task in order, which holds one batch of them and
    the last lookup, however many there are.
    """
    step = ttl_micros(ttl)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        address, last = None, None
        for batch in batches:
            runs = pc.run_end_encode(batch.column(0))
            times = batch.column(1).to_numpy()
            found, start = [], 0
            for ip, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                if ip != address:
                    address, last = ip, None
                at = start if last is None else start + int(np.searchsorted(times[start:end], last + step))
                while at < end:
                    last = int(times[at])
                    found.append((ip, last))
                    at += int(np.searchsorted(times[at:end], last + step))
                start = end
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.int64())], ["ip", "micros"])

    times = sightings.select("ip", F.unix_micros("ts").alias("micros")).distinct()
    in_order = times.repartition("ip").sortWithinPartitions("ip", "micros")
    return in_order.mapInArrow(pick, "ip string, micros long").select(
        "ip", F.timestamp_micros("micros").alias("requested_at"))


def start_lookups(raw_stream: DataFrame, lookups: DataFrame, store: str, checkpoint: str, ttl=DEFAULT_TTL,
                  trigger: dict | None = None) -> StreamingQuery:
    """Store when each micro-batch saw addresses that ``lookups``, the answers already there, don't cover."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_part(uncovered(normalize_requests(batch), lookups, ttl), store, batch_id)

    writer = raw_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_lookups_due(spark: SparkSession, store: str, ttl=DEFAULT_TTL) -> DataFrame:
    """All lookups due so far; those of one address are at least ``ttl`` apart."""
    return lookups_due(read_parts(spark, store, SIGHTINGS), ttl)
