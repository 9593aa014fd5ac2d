"""Periods, the trailing time window, caller scopes and argument checks.

Every report reads the rows of one trailing window: ``as_of - P < ts <= as_of``
(strict lower edge). ``as_of`` is fixed by the caller, so history can be
replayed and several reports can share one instant.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqlens.functions.timecols import (MICROS_PER_SECOND, date_of_micros, instant,
                                        to_micros)


@dataclass(frozen=True)
class Period:
    """A trailing lookback and the timeline grain that goes with it."""

    name: str
    seconds: int
    grain_seconds: int


PERIODS = {
    "hour": Period("hour", 3_600, 300),
    "day": Period("day", 86_400, 3_600),
}

_BUCKET = re.compile(r"anon_[0-9]+", re.ASCII)


def resolve_period(period) -> Period:
    if isinstance(period, Period):
        return period
    if period not in PERIODS:
        raise ValueError(f"period must be one of {sorted(PERIODS)}, got {period!r}")
    return PERIODS[period]


def check_k(k) -> int:
    if isinstance(k, bool) or not isinstance(k, int) or k < 0:
        raise ValueError(f"k must be a non-negative integer, got {k!r}")
    return k


def check_api_key(api_key) -> str:
    if not isinstance(api_key, str) or api_key == "":
        raise ValueError("api_key must be a non-empty string")
    return api_key


def check_bucket(bucket) -> str:
    if not isinstance(bucket, str) or not _BUCKET.fullmatch(bucket):
        raise ValueError(f"bucket must look like 'anon_<digits>', got {bucket!r}")
    return bucket


def trailing_window(log: DataFrame, as_of, period) -> DataFrame:
    """Rows with ``as_of - P < ts <= as_of``.

    On a date-partitioned canonical log the matching ``event_date`` range is
    added too, so the scan reads only the partitions of the window.
    """
    p = resolve_period(period)
    hi = to_micros(as_of)
    lo = hi - p.seconds * MICROS_PER_SECOND
    rows = log.where((F.col("ts") > instant(lo)) & (F.col("ts") <= instant(hi)))
    if "event_date" in log.columns:
        rows = rows.where(F.col("event_date").between(F.lit(date_of_micros(lo)), F.lit(date_of_micros(hi))))
    return rows


def keyed(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("api_key") != "")


def anonymous(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("api_key") == "")


def for_key(rows: DataFrame, api_key: str) -> DataFrame:
    return rows.where(F.col("api_key") == F.lit(check_api_key(api_key)))


def for_bucket(rows: DataFrame, bucket: str) -> DataFrame:
    """One anonymous bucket, matched exactly: 'anon_1' never includes 'anon_12' or 'anon_01'.

    The bucket is the index's 'anon_<digits>' prefix, so its rows' index also
    starts with '<bucket>_'. That redundant prefix test is a plain column
    predicate Parquet can use, where the derived bucket column cannot be
    pushed into a scan of the raw log.
    """
    b = check_bucket(bucket)
    return rows.where((F.col("api_key") == "") & F.col("index_key").startswith(b + "_")
                      & (F.col("bucket") == F.lit(b)))


def scoped(log: DataFrame, as_of, period, api_key: str | None = None,
           bucket: str | None = None) -> DataFrame:
    """The window rows of one key or one bucket (exactly one of them)."""
    if (api_key is None) == (bucket is None):
        raise ValueError("give exactly one of api_key and bucket")
    if api_key is not None:
        check_api_key(api_key)
    else:
        check_bucket(bucket)
    rows = trailing_window(log, as_of, period)
    return for_key(rows, api_key) if api_key is not None else for_bucket(rows, bucket)


def sorted_small(df: DataFrame, *order) -> DataFrame:
    """Sort a result whose size is bounded by its parameters (a board, a timeline).

    The finished rows move to one partition and are sorted there, without the
    sampling job a global ``orderBy`` runs to find range bounds; what computes
    them still runs in parallel. Use it only where the row count is bounded by
    k, the window and the grain, never by the data.
    """
    return df.repartition(1).sortWithinPartitions(*order)
