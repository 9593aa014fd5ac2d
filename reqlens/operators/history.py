"""What was known at the time of each request: the latest event before it, for the same key.

Joining a log to every earlier event of a key would pair all events of a busy key with all its rows, and sorting
both together would put that key into one task. Here time is cut into hours. Each hour of a key that has requests
gets the events inside it and the last one before it, so a row meets only these, and the hours of a busy key are
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqlens.functions.timecols import floor_time

CELL_SECONDS = 3_600


def latest_before(rows: DataFrame, events: DataFrame, key: str, at: str, name: str) -> DataFrame:
    """``rows`` with the newest event of the same ``key`` at or before their time ``ts``, as a struct called ``name``.

    ``events`` has ``key``, its time ``at`` (at most one event of a key at each time) and the columns to attach.
    The struct holds all columns but the key, and is NULL where there was no event yet. Rows are neither repeated
    nor dropped; rows with a null key get no event.
    """
    event = F.struct(at, *[c for c in events.columns if c not in (key, at)])
    inside = (events.select(key, event.alias("_event"), floor_time(F.col(at), CELL_SECONDS).alias("_cell"))
              .groupBy(key, "_cell").agg(F.array_sort(F.collect_list("_event")).alias("_inside")))
    rows = rows.withColumn("_cell", floor_time(F.col("ts"), CELL_SECONDS))
    asked = rows.where(F.col(key).isNotNull()).select(key, "_cell", F.lit(True).alias("_asked")).distinct()
    earlier = Window.partitionBy(key).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = inside.join(asked, [key, "_cell"], "full").select(
        key, "_cell", "_inside", "_asked",
        F.last(F.element_at("_inside", -1), ignorenulls=True).over(earlier).alias("_carried"))
    cells = cells.where("_asked AND (_inside IS NOT NULL OR _carried IS NOT NULL)").drop("_asked")
    joined = rows.join(cells, [key, "_cell"], "left")
    return joined.withColumn(name, F.coalesce(_last_until(at), "_carried")).drop("_cell", "_inside", "_carried")


def _last_until(at: str) -> Column:
    """The last event of the row's hour that is not after the row."""
    return F.try_element_at(F.filter("_inside", lambda e: e[at] <= F.col("ts")), F.lit(-1))
