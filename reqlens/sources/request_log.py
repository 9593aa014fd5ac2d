"""The canonical request log: naming the slots, deriving the bucket, quarantine.

``normalize_requests`` is a pure projection, so Catalyst pushes filters on
``ts`` straight into the Parquet scan of the raw log. ``ingest_request_log``
writes the canonical log partitioned by UTC ``event_date``, so reports that
read it prune to the dates of their window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqlens.functions.timecols import utc_date
from reqlens.sources import schemas
from reqlens.sources.parts import write_part

# An anonymous index is 'anon_<digits>_<digits>'; the bucket is its 'anon_<digits>' prefix.
BUCKET_PATTERN = r"^(anon_[0-9]+)_"
ANONYMOUS_INDEX_PATTERN = r"^anon_[0-9]+_[0-9]+\z"

# Rows that stay together when one file is cut into deliveries.
DELIVERY_ROWS = 100

CANONICAL_COLUMNS = [f.name for f in schemas.REQUESTS.fields]
RAW_COLUMNS = [f.name for f in schemas.RAW_REQUESTS.fields]


def _text(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(""))


def bucket_of(index_key: Column) -> Column:
    """'anon_<digits>' when the index starts with it and '_', else NULL (case-sensitive)."""
    return F.nullif(F.regexp_extract(index_key, BUCKET_PATTERN, 1), F.lit(""))


def normalize_requests(raw: DataFrame) -> DataFrame:
    """Name and type the raw slots; one output row per input row.

    Strings read NULL as '' and are otherwise unchanged; a NaN latency is NULL;
    the status is truncated toward zero to INT, NULL when NaN or out of range.
    """
    status = F.when(~F.isnan("double2"), F.col("double2")).try_cast("int")
    return raw.select(
        F.col("timestamp").alias("ts"),
        F.col("index1").alias("index_key"),
        _text("blob1").alias("api_key"),
        _text("blob2").alias("ip"),
        _text("blob3").alias("url"),
        _text("blob6").alias("user_agent"),
        _text("blob7").alias("referrer"),
        F.nanvl(F.col("double1"), F.lit(None).cast("double")).alias("response_ms"),
        status.alias("status_code"),
        F.col("_sample_interval").alias("weight"),
        bucket_of(F.col("index1")).alias("bucket"),
        utc_date(F.col("timestamp")).alias("event_date"),
    )


def invalid_request_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose index, status, latency or weight cannot be trusted, with the first reason.

    The checks only flag rows; the canonical log keeps them.
    """
    anonymous = F.coalesce(F.col("blob1"), F.lit("")) == ""
    bad_index = anonymous & ~F.coalesce(F.col("index1").rlike(ANONYMOUS_INDEX_PATTERN), F.lit(False))
    s = F.col("double2")
    bad_status = s.isNull() | F.isnan(s) | (s != F.floor(s)) | (s < 100) | (s > 599)
    r = F.col("double1")
    bad_latency = r.isNull() | F.isnan(r) | (r < 0)
    w = F.col("_sample_interval")
    bad_weight = w.isNull() | (w < 1)
    reason = (
        F.when(bad_index, "bad_index")
        .when(bad_status, "bad_status")
        .when(bad_latency, "bad_latency")
        .when(bad_weight, "bad_weight")
    )
    return (
        raw.select(*RAW_COLUMNS, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def deliveries(raw: DataFrame, n: int) -> list[DataFrame]:
    """A stored log cut into ``n`` deliveries, so that a backlog is loaded in steps that each count once done.

    ``raw`` must be read from files. Whole files stay together if there are enough of them, and each delivery then
    reads its own files only. Otherwise runs of ``DELIVERY_ROWS`` rows are dealt out.
    """
    file, row = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    files = sorted(r[0] for r in raw.select(file).distinct().collect())
    if len(files) >= n:
        return [raw.where(file.isin(files[i * len(files) // n:(i + 1) * len(files) // n])) for i in range(n)]
    return [raw.where(F.pmod(F.floor(row / DELIVERY_ROWS), F.lit(n)) == i) for i in range(n)]


def write_requests(requests: DataFrame, path: str, load: str) -> None:
    """Add the canonical rows of one load to the log at ``path``, partitioned by event_date and load.

    Loading the same input again under the same name replaces its own rows only. Rows are sorted by key and
    time inside each file, so Parquet row-group statistics let a one-key drill-down skip most of a date's data.
    """
    write_part(requests.select(*CANONICAL_COLUMNS), path, load, "event_date", sort=("api_key", "ts"))


def ingest_request_log(raw: DataFrame, log_path: str, quarantine_path: str, load: str) -> None:
    """Add one load of raw rows to the canonical log, and its untrusted rows to the quarantine report."""
    write_requests(normalize_requests(raw), log_path, load)
    invalid = invalid_request_rows(raw).withColumn("event_date", utc_date(F.col("timestamp")))
    write_part(invalid, quarantine_path, load, "event_date")
