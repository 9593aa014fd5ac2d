"""Apply registry edits continuously, with restart after a stop.

Edits can arrive in any batch order, but they apply in (received_at, edit_id)
order. Each micro-batch stores only the fields that it edits, with the order
key of the winning edit, and its rejected edits. The current registry is the
starting one with the latest edit of each field, so a repeated batch or one
that arrives out of order changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reqlens.operators.registry import apply_patches, edit_patches, merge_patches, rejected_key_edits
from reqlens.sources import schemas
from reqlens.sources.parts import read_parts, write_part


def start_key_edits(edit_stream: DataFrame, store: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_part(rejected_key_edits(batch), os.path.join(store, "rejected"), batch_id)
            write_part(edit_patches(batch), os.path.join(store, "patches"), batch_id)
        finally:
            batch.unpersist()

    writer = (edit_stream.writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(apply))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_registry_snapshot(base_registry: DataFrame, store: str) -> DataFrame:
    """``base_registry`` with all edits that have arrived."""
    patches = read_parts(base_registry.sparkSession, os.path.join(store, "patches"), schemas.EDIT_PATCHES)
    return apply_patches(base_registry, merge_patches(patches))


def read_rejected(spark: SparkSession, store: str) -> DataFrame:
    return read_parts(spark, os.path.join(store, "rejected"), schemas.REJECTED_EDITS)
