"""IP geolocation: fresh answers, enrichment, the lookups still to make, and labels.

An answer is fresh when ``as_of - ttl < fetched_at <= as_of``. A fresh 'fail'
answer counts as an answer (it needs no new lookup) but gives no location.
The lookup table grows with the number of addresses, so its joins are left to
the planner and adaptive execution; nothing forces a broadcast of it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reqlens.functions.labels import joined_present, network_details
from reqlens.functions.timecols import MICROS_PER_SECOND, instant, to_micros
from reqlens.operators.dimensions import bucket_top_ip
from reqlens.operators.history import latest_before
from reqlens.operators.leaderboards import anonymous_board
from reqlens.operators.window import anonymous, check_bucket, check_k, sorted_small, trailing_window
from reqlens.sources import schemas
from reqlens.sources.parts import read_parts, write_part
from reqlens.sources.schemas import IP_LOOKUP_COLUMNS

DEFAULT_TTL = dt.timedelta(hours=1)
LOCATION_COLUMNS = ["country", "region_name", "city", "isp", "org"]


def ttl_micros(ttl) -> int:
    if isinstance(ttl, dt.timedelta):
        return int(ttl / dt.timedelta(microseconds=1))
    if isinstance(ttl, (int, float)):
        return int(ttl * MICROS_PER_SECOND)
    raise TypeError("ttl must be a timedelta or a number of seconds")


def latest_answers(lookups: DataFrame, as_of=None, ttl=None) -> DataFrame:
    """One answer per exact ip string: the one with the latest fetched_at.

    With ``as_of``, answers after it are ignored; with ``ttl`` as well, only
    fresh ones count. Ties on fetched_at are broken by the whole answer, so
    the choice is deterministic and exact repeats collapse to one.
    """
    rows = lookups
    if as_of is not None:
        hi = to_micros(as_of)
        rows = rows.where(F.col("fetched_at") <= instant(hi))
        if ttl is not None:
            rows = rows.where(F.col("fetched_at") > instant(hi - ttl_micros(ttl)))
    others = [c for c in IP_LOOKUP_COLUMNS if c not in ("ip", "fetched_at")]
    best = F.max(F.struct("fetched_at", *others)).alias("a")
    return rows.groupBy("ip").agg(best).select(
        "ip", *[F.col(f"a.{c}").alias(c) for c in IP_LOOKUP_COLUMNS if c != "ip"])


def current_ip_locations(lookups: DataFrame, as_of=None) -> DataFrame:
    """One current row per ip: its latest answer at or before ``as_of``, any status or age."""
    return latest_answers(lookups, as_of).select(*IP_LOOKUP_COLUMNS)


def write_ip_locations(answers: DataFrame, path: str, load: str) -> None:
    """Add the newest answers of one load to the location table at ``path``; no stored answer is rewritten."""
    write_part(current_ip_locations(answers), path, load)


def read_ip_locations(spark: SparkSession, path: str) -> DataFrame:
    """The stored table: per ip the latest answer of all loads, however old the answers of the last one are."""
    return current_ip_locations(read_parts(spark, path, schemas.IP_LOOKUPS))


def fresh_locations(lookups: DataFrame, as_of, ttl=DEFAULT_TTL) -> DataFrame:
    """Latest fresh answer per ip; location columns are NULL for a 'fail' answer."""
    a = latest_answers(lookups, as_of, ttl)
    failed = F.col("status") == "fail"
    return a.select(
        "ip",
        F.col("status").alias("geo_status"),
        *[F.when(failed, F.lit(None).cast("string")).otherwise(F.col(c)).alias(c) for c in LOCATION_COLUMNS],
        "fetched_at",
    )


def attach_locations(df: DataFrame, lookups: DataFrame, as_of, ttl=DEFAULT_TTL, ip_col: str = "ip") -> DataFrame:
    """Add each row's latest fresh answer (geo_status and location columns) by ``ip_col``.

    Rows whose IP has no fresh answer keep NULLs; no row is added or lost.
    """
    geo = fresh_locations(lookups, as_of, ttl).withColumnRenamed("ip", ip_col)
    return df.join(geo, ip_col, "left")


def window_anonymous_ips(log: DataFrame, as_of, period) -> DataFrame:
    """Distinct non-empty client IPs of anonymous window rows."""
    rows = anonymous(trailing_window(log, as_of, period))
    return rows.where(F.col("ip") != "").select("ip").distinct()


def geo_enrich(log: DataFrame, lookups: DataFrame, as_of, period="hour", ttl=DEFAULT_TTL) -> DataFrame:
    """Each anonymous IP of the window with its latest fresh answer; IPs without one keep NULLs."""
    ips = window_anonymous_ips(log, as_of, period)
    return attach_locations(ips, lookups, as_of, ttl).select("ip", "geo_status", *LOCATION_COLUMNS, "fetched_at")


def ips_needing_lookup(log: DataFrame, lookups: DataFrame, as_of, period="hour", ttl=DEFAULT_TTL) -> DataFrame:
    """Anonymous IPs of the window with no fresh answer (the cache misses)."""
    hi = to_micros(as_of)
    fresh = (lookups.where((F.col("fetched_at") <= instant(hi))
                           & (F.col("fetched_at") > instant(hi - ttl_micros(ttl))))
             .select("ip").distinct())
    return window_anonymous_ips(log, as_of, period).join(fresh, "ip", "left_anti")


def top_ip_per_bucket(log: DataFrame, as_of, period="hour", k: int = 10) -> DataFrame:
    """Every bucket on the anonymous board with its heaviest non-empty IP.

    ``top_ip`` comes out of the same aggregation as the board (see
    ``bucket_summaries``), so no second pass over the window is needed.
    ``resolved_ip`` falls back to the sample ip.
    """
    board = anonymous_board(log, as_of, period, check_k(k))
    return (board.select("bucket", "ip_sample", "top_ip",
                         F.coalesce(F.col("top_ip"), F.col("ip_sample")).alias("resolved_ip"),
                         "request_count", "requests_per_second", "avg_response_ms", "success_rate")
            .orderBy(F.col("request_count").desc(), F.col("bucket").asc()))


def _organisation() -> Column:
    return F.coalesce(F.nullif(F.col("org"), F.lit("")), F.nullif(F.col("isp"), F.lit("")))


def anonymous_labels(log: DataFrame, lookups: DataFrame, as_of, period="hour", k: int = 10,
                     ttl=DEFAULT_TTL) -> DataFrame:
    """Name each board bucket by its IP, network and location.

    No resolved IP gives 'Multiple IPs'; an IP without a usable fresh answer
    gives 'IP address'.
    """
    enriched = attach_locations(top_ip_per_bucket(log, as_of, period, k), lookups, as_of, ttl, "resolved_ip")
    location = joined_present(", ", F.col("city"), F.col("country"))
    details = (F.when(F.col("resolved_ip").isNull(), F.lit("Multiple IPs"))
               .otherwise(network_details(_organisation(), location, "IP address")))
    display = F.coalesce(F.col("resolved_ip"), F.col("bucket"))
    out = enriched.select(
        "bucket", "ip_sample", "top_ip", "resolved_ip",
        display.alias("display_name"), details.alias("details"),
        "request_count", "requests_per_second", "avg_response_ms", "success_rate",
    )
    return sorted_small(out, F.col("request_count").desc(), F.col("bucket").asc())


def bucket_profile(log: DataFrame, lookups: DataFrame, bucket: str, as_of, period="hour",
                   ttl=DEFAULT_TTL) -> DataFrame:
    """Exactly one row naming a bucket for its drill-down header (top IP only, no sample fallback)."""
    b = check_bucket(bucket)
    spark = log.sparkSession
    probe = spark.range(0, 1, 1, 1).select(F.lit(b).alias("bucket"))
    top = bucket_top_ip(log, b, as_of, period).select(F.lit(b).alias("bucket"), "ip")
    geo = fresh_locations(lookups, as_of, ttl)
    row = probe.join(top, "bucket", "left").join(geo, "ip", "left")
    location = joined_present(", ", F.col("city"), F.col("region_name"), F.col("country"))
    details = (F.when(F.col("ip").isNull(), F.lit("Anonymous User Group"))
               .otherwise(network_details(_organisation(), location, "Anonymous User Group")))
    return row.select("bucket", F.coalesce(F.col("ip"), F.col("bucket")).alias("display_name"),
                      details.alias("details"))


def locate_requests(log: DataFrame, lookups: DataFrame) -> DataFrame:
    """Every request with the location its address had then: the last successful answer fetched before it.

    Answers never expire here, failed ones are passed over, and later ones don't change earlier requests. Of answers
    fetched at one moment, the first by country, region and city holds.
    """
    places = ("country_code", "region_name", "city")
    first = F.min(F.struct(*[part for c in places for part in (F.col(c).isNull().alias(f"no_{c}"), c)])).alias("first")
    answers = (lookups.where("status = 'success' AND ip <> ''").groupBy("ip", "fetched_at").agg(first)
               .select("ip", "fetched_at", *[F.col(f"first.{c}").alias(c) for c in places]))
    rows = log.select("ts", "api_key", "bucket", "ip", "status_code", "weight")
    located = latest_before(rows, answers, "ip", "fetched_at", "location")
    return located.select(*rows.columns, *[F.col(f"location.{c}").alias(c) for c in places],
                          F.col("location.fetched_at").alias("located_at"))
