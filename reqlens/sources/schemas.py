"""Explicit schemas: every table is read with one, never by inference."""

from __future__ import annotations

from pyspark.sql import types as T

# The request log as the event store writes it: positional slots.
RAW_REQUESTS = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("index1", T.StringType()),
    T.StructField("blob1", T.StringType()),
    T.StructField("blob2", T.StringType()),
    T.StructField("blob3", T.StringType()),
    T.StructField("blob4", T.StringType()),
    T.StructField("blob5", T.StringType()),
    T.StructField("blob6", T.StringType()),
    T.StructField("blob7", T.StringType()),
    T.StructField("double1", T.DoubleType()),
    T.StructField("double2", T.DoubleType()),
    T.StructField("_sample_interval", T.LongType()),
])

# The canonical log: named, typed slots plus the derived bucket and date.
REQUESTS = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("index_key", T.StringType()),
    T.StructField("api_key", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("referrer", T.StringType()),
    T.StructField("response_ms", T.DoubleType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("weight", T.LongType()),
    T.StructField("bucket", T.StringType()),
    T.StructField("event_date", T.DateType()),
])

REGISTRY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("api_key", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("organization", T.StringType()),
    T.StructField("is_academic", T.BooleanType()),
    T.StructField("max_per_second", T.IntegerType()),
    T.StructField("max_per_day", T.IntegerType()),
    T.StructField("premium_domain", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("expires_at", T.TimestampType()),
    T.StructField("credit_card_on_file", T.BooleanType()),
])

KEY_EDITS = T.StructType([
    T.StructField("edit_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

IP_LOOKUPS = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("zip", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("isp", T.StringType()),
    T.StructField("org", T.StringType()),
    T.StructField("asn", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# Hourly sums per caller and status.
ROLLUP = T.StructType([
    T.StructField("hour_start", T.TimestampType()),
    T.StructField("scope_kind", T.StringType()),
    T.StructField("scope", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("request_count", T.LongType()),
    T.StructField("latency_sum", T.DoubleType()),
    T.StructField("row_count", T.LongType()),
])

# Replayed hourly leaderboards.
BOARD_HISTORY = T.StructType([
    T.StructField("as_of", T.TimestampType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("api_key", T.StringType()),
    T.StructField("request_count", T.LongType()),
    T.StructField("avg_response_ms", T.DoubleType()),
    T.StructField("success_rate", T.DoubleType()),
])

# Edits reduced to one row per registry id; an order says which edit set the field.
EDIT_ORDER = T.StructType([
    T.StructField("received_at", T.TimestampType()),
    T.StructField("edit_id", T.LongType()),
])
EDIT_PATCHES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name_order", EDIT_ORDER),
    T.StructField("name", T.StringType()),
    T.StructField("mps_order", EDIT_ORDER),
    T.StructField("max_per_second", T.IntegerType()),
])
REJECTED_EDITS = T.StructType([*KEY_EDITS.fields, T.StructField("reason", T.StringType())])

REGISTRY_COLUMNS = [f.name for f in REGISTRY.fields]
IP_LOOKUP_COLUMNS = [f.name for f in IP_LOOKUPS.fields]
