"""The request log, its quarantine and its hourly rollup as one store that grows load by load.

A load adds its rows to all three tables at once. Loads may share dates and bring late rows, and a load that is
repeated changes nothing, even after its parts were merged with others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reqlens.functions.measures import weight_sum
from reqlens.functions.timecols import utc_date
from reqlens.operators.rollup import hourly_usage_rollup, merge_rollups
from reqlens.sources import schemas
from reqlens.sources.journal import Journal, StoredTable
from reqlens.sources.request_log import CANONICAL_COLUMNS, invalid_request_rows, normalize_requests

REQUESTS = StoredTable("requests", schemas.REQUESTS, "event_date", ("api_key", "ts"))
QUARANTINE = StoredTable("quarantine", T.StructType([
    *schemas.RAW_REQUESTS.fields, T.StructField("reason", T.StringType()), T.StructField("event_date", T.DateType())]),
    "event_date")
ROLLUP = StoredTable("rollup", schemas.ROLLUP, "hour_date", ("hour_start", "scope"),
                     lambda sums: _dated(merge_rollups(sums)))
TABLES = (REQUESTS, QUARANTINE, ROLLUP)


def _dated(rollup: DataFrame) -> DataFrame:
    return rollup.withColumn("hour_date", utc_date(F.col("hour_start")))


def load_requests(raw: DataFrame, store: str, load: str) -> bool:
    """Add the raw rows of one load to the store; False, without a change, if that load was added before.

    The rollup is computed from the canonical rows just written, so the raw rows are read twice, not three times.
    """
    journal = Journal(raw.sparkSession, store)
    if journal.has_load(load):
        return False
    requests = journal.write(REQUESTS, normalize_requests(raw).select(*CANONICAL_COLUMNS))
    invalid = invalid_request_rows(raw).withColumn("event_date", utc_date(F.col("timestamp")))
    quarantine = journal.write(QUARANTINE, invalid)
    rollup = journal.write(ROLLUP, _dated(hourly_usage_rollup(journal.read(REQUESTS, requests))))
    return journal.add_load(load, {REQUESTS.name: requests, QUARANTINE.name: quarantine, ROLLUP.name: rollup})


def read_requests(spark: SparkSession, store: str) -> DataFrame:
    """The canonical log of all loads."""
    return Journal(spark, store).read(REQUESTS)


def read_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """The raw rows of all loads that cannot be trusted, with the reason."""
    return Journal(spark, store).read(QUARANTINE)


def read_rollup(spark: SparkSession, store: str) -> DataFrame:
    """The hourly sums over all loads; each group appears once."""
    return merge_rollups(Journal(spark, store).read(ROLLUP))


def compact(spark: SparkSession, store: str, least_parts: int = 2) -> bool:
    """Merge the parts of each date that has ``least_parts`` or more, in all tables; False if another merge was faster.

    A date is written again as a whole, so a store with few late rows may ask for more parts before it does so.
    """
    return Journal(spark, store).merge(TABLES, least_parts)


def _last_expired(journal: Journal, keep_days: int) -> str | None:
    """The newest date that lies ``keep_days`` or more before the latest one loaded, as ISO text."""
    if keep_days < 1:
        raise ValueError("keep_days must be 1 or more")
    dates = [folder.rsplit("=", 1)[1] for folder in journal.parts().get(REQUESTS.name, [])]
    dates = [d for d in dates if d[0].isdigit()]  # rows without a time have no date and never expire
    return (dt.date.fromisoformat(max(dates)) - dt.timedelta(days=keep_days)).isoformat() if dates else None


def expire(spark: SparkSession, store: str, keep_days: int) -> None:
    """Delete the requests and quarantined rows of dates ``keep_days`` or more before the latest one loaded.

    The rollup keeps counting them. Run it after each load, so that late rows of expired dates reach the rollup only.
    The rows are gone for all readers at once; ``Journal.dropped`` lists the folders that held them.
    """
    journal = Journal(spark, store)
    last = _last_expired(journal, keep_days)
    if last is not None:
        journal.drop((REQUESTS.name, QUARANTINE.name), lambda folder: folder.rsplit("=", 1)[1] <= last)


def retained_totals(spark: SparkSession, store: str, keep_days: int) -> DataFrame:
    """``daily_totals`` of every date ever loaded, and whether it has expired."""
    last = _last_expired(Journal(spark, store), keep_days)
    return daily_totals(spark, store).select(
        "event_date", (F.col("event_date") <= F.lit(last).cast("date")).alias("expired"), "row_count",
        "quarantined_rows", "rollup_request_count")


def parts_per_date(spark: SparkSession, store: str) -> DataFrame:
    """``event_date, parts``: in how many parts each date of the canonical log lies."""
    dates = [folder.rsplit("=", 1)[1] for folder in Journal(spark, store).parts().get(REQUESTS.name, [])]
    listed = spark.createDataFrame([(d,) for d in dates], "value string")
    return listed.groupBy(listed.value.try_cast("date").alias("event_date")).agg(F.count("*").alias("parts"))


def daily_totals(spark: SparkSession, store: str) -> DataFrame:
    """Rows and requests of each date in the canonical log, the rollup and the quarantine, to check one by the others."""
    journal = Journal(spark, store)
    folders = journal.parts()
    requests, quarantine, rollup = (journal.read(t, folders.get(t.name, [])) for t in TABLES)
    logged = requests.groupBy("event_date").agg(F.count("*").alias("row_count"), weight_sum().alias("request_count"))
    summed = (rollup.groupBy(utc_date(F.col("hour_start")).alias("event_date"))
              .agg(F.sum("request_count").alias("rollup_request_count")))
    held = quarantine.groupBy("event_date").agg(F.count("*").alias("quarantined_rows"))
    return (logged.join(summed, "event_date", "full").join(held, "event_date", "full")
            .select("event_date", *[F.coalesce(c, F.lit(0)).alias(c) for c in
                                    ("row_count", "request_count", "rollup_request_count", "quarantined_rows")]))
