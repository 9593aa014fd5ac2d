"""Use of API keys against the registry, and where traffic comes from: countries and referring sites.

Each report aggregates the log to keys, addresses or referrers first and joins or parses only these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqlens.functions.measures import pct, ratio, weight_sum
from reqlens.functions.timecols import instant, to_micros
from reqlens.operators.dimensions import top_from_sums, value_sums
from reqlens.operators.registry import owner_details, registry_by_key
from reqlens.operators.window import keyed, trailing_window

SECONDS_PER_DAY = 86_400


def between(log: DataFrame, start=None, end=None) -> DataFrame:
    """Rows with ``start <= ts < end``; a bound that is None is open."""
    if start is not None:
        log = log.where(F.col("ts") >= instant(to_micros(start)))
    return log if end is None else log.where(F.col("ts") < instant(to_micros(end)))


def key_limit_usage(log: DataFrame, registry: DataFrame, start=None, end=None) -> DataFrame:
    """Each key's busiest clock second and UTC date, and whether they exceed its registered limits.

    A limit of NULL or 0 means no limit. Keys that are not registered have none and stay in the result.
    """
    second = F.unix_seconds("ts").alias("second")
    seconds = keyed(between(log, start, end)).groupBy("api_key", second).agg(weight_sum().alias("n"))
    day = F.floor(F.col("second") / SECONDS_PER_DAY).alias("day")
    days = seconds.groupBy("api_key", day).agg(F.max("n").alias("in_second"), F.sum("n").alias("in_day"))
    peaks = days.groupBy("api_key").agg(F.max("in_second").alias("peak_per_second"), F.max("in_day").alias("peak_per_day"))
    limits = registry_by_key(registry.select("api_key", "id", "max_per_second", "max_per_day"))

    def over(unit: str) -> Column:
        limit = F.col(f"max_per_{unit}")
        return F.coalesce((limit != 0) & (F.col(f"peak_per_{unit}") > limit), F.lit(False)).alias(f"over_per_{unit}")

    return peaks.join(limits, "api_key", "left").select(
        "api_key", "peak_per_second", "max_per_second", over("second"), "peak_per_day", "max_per_day", over("day"))


def registry_traffic_audit(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Every key of the log or the registry: whether it is registered, its traffic, and its use after expiry.

    The log is summed per key before it meets the registry. Single rows are compared only for keys that expire.
    """
    known = registry_by_key(registry.select("api_key", "id", "expires_at")).where("api_key <> ''")
    used = keyed(log).groupBy("api_key").agg(weight_sum().alias("request_count"), F.max("ts").alias("last_seen"))
    expiring = known.where("expires_at IS NOT NULL").select("api_key", F.col("expires_at").alias("end"))
    late = (keyed(log).select("api_key", "ts", "weight").join(expiring, "api_key").where("ts >= end")
            .groupBy("api_key").agg(weight_sum().alias("expired_request_count")))
    return known.join(used, "api_key", "full").join(late, "api_key", "left").select(
        "api_key", F.col("id").isNotNull().alias("registered"), "expires_at",
        F.coalesce("request_count", F.lit(0)).alias("request_count"), "last_seen",
        F.coalesce("expired_request_count", F.lit(0)).alias("expired_request_count"))


def country_by_ip(lookups: DataFrame) -> DataFrame:
    """The country code of each address by its latest successful answer, NULL where that names none."""
    code = F.min(F.nullif(F.col("country_code"), F.lit(""))).alias("code")
    answers = lookups.where("status = 'success' AND ip <> ''").groupBy("ip", "fetched_at").agg(code)
    return answers.groupBy("ip").agg(F.max_by("code", "fetched_at").alias("country_code"))


def traffic_by_country(log: DataFrame, lookups: DataFrame, start=None, end=None) -> DataFrame:
    """Requests and distinct addresses per country, with each one's share; unknown countries are NULL."""
    addresses = between(log, start, end).groupBy("ip").agg(weight_sum().alias("n"))
    countries = addresses.join(country_by_ip(lookups), "ip", "left").groupBy("country_code").agg(
        F.sum("n").alias("request_count"), F.count_if(F.col("ip") != "").alias("ip_count"))
    total = F.sum("request_count").over(Window.partitionBy())
    return countries.withColumn("percentage", pct(ratio(F.col("request_count"), total)))


def referrer_host(referrer: Column) -> Column:
    """The lower-cased host of a referrer, without user and port; '' if it has none."""
    authority = F.regexp_extract(F.trim(referrer), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)
    return F.lower(F.regexp_replace(F.regexp_replace(authority, r"(?s)^.*@", ""), r":[0-9]*\z", ""))


def referrer_domains(log: DataFrame, as_of, period="hour", k: int = 10) -> DataFrame:
    """The k heaviest referring hosts, ties by name; each distinct referrer is parsed once."""
    sums = value_sums(trailing_window(log, as_of, period), "referrer")
    domains = sums.select(referrer_host(F.col("referrer")).alias("domain"), "request_count").where("domain <> ''")
    return top_from_sums(domains.groupBy("domain").agg(F.sum("request_count").alias("request_count")), "domain", k)


def anonymous_key_holders(log: DataFrame, registry: DataFrame, start=None, end=None) -> DataFrame:
    """Addresses with both anonymous and keyed requests, and the key each one uses most (ties by key) with its owner."""
    sums = between(log, start, end).where("ip <> ''").groupBy("ip", "api_key").agg(weight_sum().alias("n"))
    is_keyed = F.col("api_key") != ""
    main = F.min(F.when(is_keyed, F.struct((-F.col("n")).alias("less"), "api_key")))["api_key"]
    holders = sums.groupBy("ip").agg(
        F.sum(F.when(~is_keyed, F.col("n"))).alias("anonymous_request_count"),
        F.sum(F.when(is_keyed, F.col("n"))).alias("keyed_request_count"),
        F.count_if(is_keyed).alias("key_count"), main.alias("main_key"))
    holders = holders.where("anonymous_request_count IS NOT NULL AND key_count > 0")
    owners = owner_details(registry).withColumnRenamed("api_key", "main_key")
    return holders.join(owners, "main_key", "left").select(*holders.columns, "name", "email", "organization")
