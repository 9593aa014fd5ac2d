"""Stream the raw request log into the canonical date-partitioned log.

The file sink commits each micro-batch atomically through its metadata log,
and the checkpoint records which input files were read, so a restart resumes
without losing or duplicating rows. Late rows land in the partition of their
own event_date; nothing is dropped (there is no watermark).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reqlens.functions.timecols import utc_date
from reqlens.operators.log_store import load_requests
from reqlens.sources.request_log import (CANONICAL_COLUMNS, ingest_request_log, invalid_request_rows,
                                         normalize_requests)


def start_ingest(raw_stream: DataFrame, log_path: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Append the canonical rows of each micro-batch to the log at ``log_path``."""
    rows = normalize_requests(raw_stream).select(*CANONICAL_COLUMNS)
    writer = (rows.writeStream.format("parquet")
              .outputMode("append")
              .partitionBy("event_date")
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start(log_path)


def start_quarantine(raw_stream: DataFrame, quarantine_path: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """The invalid-row report as a side stream into its own partitioned table."""
    rows = invalid_request_rows(raw_stream).withColumn("event_date", utc_date(F.col("timestamp")))
    writer = (rows.writeStream.format("parquet")
              .outputMode("append")
              .partitionBy("event_date")
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start(quarantine_path)


def start_ingest_with_quarantine(raw_stream: DataFrame, log_path: str, quarantine_path: str, checkpoint: str,
                                 trigger: dict | None = None) -> StreamingQuery:
    """Write the canonical rows and the quarantine report from one read of each micro-batch.

    A micro-batch is bounded by its trigger, so it is persisted and read once
    for both writes. Both land under its id within each event_date; a batch replayed
    after a failure rewrites its own partitions, so nothing is duplicated.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            ingest_request_log(batch, log_path, quarantine_path, batch_id)
        finally:
            batch.unpersist()

    writer = (raw_stream.writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_store(raw_stream: DataFrame, store: str, checkpoint: str, name: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Add each micro-batch as a load to the store of log, quarantine and rollup (``operators.log_store``).

    ``name`` tells the loads of this stream from others. A batch that is replayed after a failure adds nothing, even
    if its parts were merged in the meantime.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            load_requests(batch, store, f"{name}-{batch_id}")
        finally:
            batch.unpersist()

    writer = raw_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
