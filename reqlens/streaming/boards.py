"""Continuously refreshed top-k boards over the streaming request log.

Each micro-batch does three idempotent writes under its batch id:

1. the rows the board reads, with only the columns it needs, into a row
   store partitioned by (event_date, batch_id);
2. its additive sums per time cell (the period's timeline grain) and board
   key into a cell store partitioned by (cell_date, batch_id);
3. the new board and, once that is stored, the latest event time seen so far.
   Readers take the board of the last batch that got this far.

The board at that instant T covers ``(T - P, T]``. Every cell that starts
after ``T - P`` lies wholly inside it (no row is later than T), so the board
adds those cells' sums to the sums of the raw rows of the one partial cell at
the lower edge. A refresh therefore reads cell sums plus at most one grain of
raw rows, instead of the whole window, and the strict lower edge stays exact.
Late rows land in their own cell and count as soon as they arrive. A batch
replayed after a failure rewrites the same partitions.

``start_refreshing_report`` is the general form for any report: it recomputes
the report over the row store's window after each batch.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reqlens.functions.timecols import (MICROS_PER_SECOND, date_of_micros, floor_time, instant,
                                        utc_date)
from reqlens.operators import dimensions, leaderboards
from reqlens.operators.window import check_k, keyed, resolve_period
from reqlens.sources.request_log import CANONICAL_COLUMNS, normalize_requests
from reqlens.sources.parts import read_parts, write_part

Report = Callable[[DataFrame, object], DataFrame]
SUMS = ("n", "latency", "ok")
COUNT = ("request_count",)
# One row per finished micro-batch: its id and the latest event time up to it, in epoch micros.
PROGRESS = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("max_us", T.LongType())])


@dataclass(frozen=True)
class BoardSpec:
    """How a board is built from additive sums per key.

    ``columns`` are the canonical columns that ``rows`` and the sums read;
    the row store keeps only those (plus ts and event_date), and only the
    rows ``rows`` selects, so it stays far smaller than the log.
    """

    keys: tuple
    measures: tuple
    rows: Callable[[DataFrame], DataFrame]
    board: Callable[[DataFrame], DataFrame]
    columns: tuple

    def sums(self, rows: DataFrame, *extra: str) -> DataFrame:
        selected = self.rows(rows)
        if self.measures == SUMS:
            return leaderboards.group_sums(selected, *extra, *self.keys)
        return selected.groupBy(*extra, *self.keys).agg(F.sum("weight").alias("request_count"))

    def merge(self, sums: DataFrame) -> DataFrame:
        return sums.groupBy(*self.keys).agg(*[F.sum(m).alias(m) for m in self.measures])


def users_board(registry: DataFrame, period, k: int) -> BoardSpec:
    p, k = resolve_period(period), check_k(k)
    return BoardSpec(("api_key",), SUMS, keyed,
                     lambda s: leaderboards.with_owners(leaderboards.keyed_board_from_sums(s, p.seconds, k),
                                                        registry),
                     ("api_key", "response_ms", "status_code", "weight"))


def anonymous_board(period, k: int) -> BoardSpec:
    p, k = resolve_period(period), check_k(k)

    def rows(r: DataFrame) -> DataFrame:
        return r.where((F.col("api_key") == "") & F.col("bucket").isNotNull())

    return BoardSpec(leaderboards.ANONYMOUS_GROUP, SUMS, rows,
                     lambda s: leaderboards.anonymous_board_from_groups(s, p.seconds, k)
                     .select("bucket", "ip_sample", *leaderboards.MEASURES),
                     ("api_key", *leaderboards.ANONYMOUS_GROUP, "response_ms", "weight"))


def values_board(dim: str, k: int) -> BoardSpec:
    k = check_k(k)
    return BoardSpec((dim,), COUNT, lambda r: r.where(F.col(dim) != ""),
                     lambda s: dimensions.top_from_sums(s, dim, k), (dim, "weight"))


def _paths(store: str) -> dict:
    return {name: os.path.join(store, name) for name in ("rows", "cells", "progress", "report")}


def _latest_time(rows: DataFrame, progress: str, batch_id: int) -> int:
    """The latest event time (epoch micros) up to this batch; 0 if no row has arrived yet."""
    earlier = read_parts(rows.sparkSession, progress, PROGRESS).where(F.col("batch_id") < batch_id).select("max_us")
    times = rows.select(F.unix_micros("ts").alias("max_us")).unionByName(earlier)
    return times.agg(F.max("max_us")).first()[0] or 0


def _publish(report: DataFrame, paths: dict, batch_id: int, as_of: int) -> None:
    """Store the report of a batch, which may be empty, and then mark the batch as finished."""
    report.write.mode("overwrite").parquet(os.path.join(paths["report"], f"part={batch_id}"))
    mark = report.sparkSession.range(0, 1, 1, 1).select(
        F.lit(batch_id).cast("long").alias("batch_id"), F.lit(as_of).cast("long").alias("max_us"))
    write_part(mark, paths["progress"], batch_id)


def start_board(raw_stream: DataFrame, store: str, checkpoint: str, spec: BoardSpec, period,
                trigger: dict | None = None) -> StreamingQuery:
    """Keep ``spec``'s board current for the trailing ``period`` ending at the latest event time."""
    p = resolve_period(period)
    grain = p.grain_seconds * MICROS_PER_SECOND
    paths = _paths(store)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        needed = ["ts", *dict.fromkeys(spec.columns), "event_date"]
        every = normalize_requests(batch).select(*needed).persist()
        try:
            rows = spec.rows(every)
            write_part(rows, paths["rows"], batch_id, "event_date")
            cells = spec.sums(rows.withColumn("cell_start", floor_time(F.col("ts"), p.grain_seconds)), "cell_start")
            cells = cells.withColumn("cell_date", utc_date(F.col("cell_start")))
            write_part(cells, paths["cells"], batch_id, "cell_date")
            as_of = _latest_time(every, paths["progress"], batch_id)
        finally:
            every.unpersist()
        lo = as_of - p.seconds * MICROS_PER_SECOND
        first_cell = (lo // grain + 1) * grain
        inside = (read_parts(session, paths["cells"], cells.schema)
                  .where((F.col("cell_date") >= F.lit(date_of_micros(first_cell)))
                         & (F.col("cell_start") >= instant(first_cell)))
                  .select(*spec.keys, *spec.measures))
        edge_rows = (read_parts(session, paths["rows"], rows.schema)
                     .where(F.col("event_date").between(F.lit(date_of_micros(lo)), F.lit(date_of_micros(first_cell))))
                     .where((F.col("ts") > instant(lo)) & (F.col("ts") < instant(first_cell))))
        merged = spec.merge(inside.unionByName(spec.sums(edge_rows)))
        _publish(spec.board(merged), paths, batch_id, as_of)

    writer = (raw_stream.writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(refresh))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_refreshing_report(raw_stream: DataFrame, store: str, checkpoint: str, report: Report,
                            trigger: dict | None = None) -> StreamingQuery:
    """Run ``report(log, as_of)`` over the row store after every micro-batch, as_of = latest ts."""
    paths = _paths(store)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        rows = normalize_requests(batch).select(*CANONICAL_COLUMNS).persist()
        try:
            write_part(rows, paths["rows"], batch_id, "event_date")
            as_of = _latest_time(rows, paths["progress"], batch_id)
        finally:
            rows.unpersist()
        _publish(report(read_parts(batch.sparkSession, paths["rows"], rows.schema), as_of), paths, batch_id, as_of)

    writer = (raw_stream.writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(refresh))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_current_report(spark: SparkSession, store: str) -> DataFrame:
    """The board or report of the last finished micro-batch; there must be one."""
    paths = _paths(store)
    last = read_parts(spark, paths["progress"], PROGRESS).agg(F.max("batch_id")).first()[0]
    if last is None:
        raise ValueError(f"no micro-batch has finished in {store}")
    return spark.read.parquet(os.path.join(paths["report"], f"part={last}"))
