"""Ready-to-run jobs over a folder of Parquet tables.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``request_log.parquet``, ``web_request_log.parquet``, ``api_keys_archive.parquet``,
``key_edits.parquet`` and ``ip_lookups.parquet``, runs one report with the parameters in
``DEFAULTS``, and returns a DataFrame. Reports read the raw log through the
canonical projection, so time filters reach the Parquet scan.

Jobs that write (ingest, exports, snapshots, streams) write under a fresh
folder inside the session's checkpoint directory (``spark.checkpoint.dir``),
which on a cluster must be shared storage. Only in local mode, when no
checkpoint directory is set, a temporary one is created.
"""

from __future__ import annotations

import os
import pathlib
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqlens.operators import (backfill, boards, breakdowns, caller_summary, dimensions, endpoints, geo, heavy_hitters,
                               leaderboards, log_store, outages, registry, registry_history as key_history, rollup,
                               searches, timelines, usage)
from reqlens.plans import bundles
from reqlens.sources import export, request_log, schemas
from reqlens.sources import tables as t
from reqlens.streaming import aggregates as stream_aggregates
from reqlens.streaming import boards as stream_boards
from reqlens.streaming import ingest as stream_ingest
from reqlens.streaming import lookups as stream_lookups
from reqlens.streaming import registry as stream_registry
from reqlens.streaming.sources import stream_key_edits, stream_raw_requests


@dataclass(frozen=True)
class JobDefaults:
    """Parameters the jobs run with: one dashboard instant over the bundled sample log."""

    as_of: str = "2025-06-08 12:00:00"
    period: str = "day"
    k: int = 10
    api_key: str = "ak17dbb1e0d2656dbfb43e4714db1ad4"
    bucket: str = "anon_37"
    page: int = 2
    page_size: int = 10
    backfill_start: str = "2025-06-02 00:00:00"
    backfill_end: str = "2025-06-09 00:00:00"
    stream_grain: str = "5 minutes"
    keep_days: int = 3


DEFAULTS = JobDefaults()

_SQL_DIR = pathlib.Path(__file__).parent


def expected_sql() -> dict[str, str]:
    """DuckDB SQL stating what each job returns with ``DEFAULTS``, keyed by job name.

    The SQL reads views named after the tables (request_log, api_keys_archive,
    key_edits, ip_lookups). Jobs whose result SQL cannot state exactly have none.
    """
    return {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}


# ---------------------------------------------------------------- inputs

def requests(spark: SparkSession, tables_dir: str, api_key: str | None = None) -> DataFrame:
    """The canonical log, projected from the raw table; with ``api_key``, the rows of that key only.

    The key is compared in the raw table, where Parquet can skip what doesn't match.

    ``event_date`` is dropped: on the raw table it is not a partition column,
    so a date predicate on it would only add per-row work.
    """
    raw = t.read_raw_requests(spark, t.table_path(tables_dir, t.RAW_REQUESTS_TABLE))
    if api_key is not None:
        raw = raw.where(F.col("blob1") == api_key)
    return request_log.normalize_requests(raw).drop("event_date")


def all_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The API's and the web site's logs together, in canonical form."""
    web = t.read_raw_requests(spark, t.table_path(tables_dir, t.RAW_WEB_REQUESTS_TABLE))
    return requests(spark, tables_dir).union(request_log.normalize_requests(web).drop("event_date"))


def api_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.read_registry(spark, t.table_path(tables_dir, t.REGISTRY_TABLE))


def edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.read_key_edits(spark, t.table_path(tables_dir, t.KEY_EDITS_TABLE))


def lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.read_ip_lookups(spark, t.table_path(tables_dir, t.IP_LOOKUPS_TABLE))


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one job run under the session's checkpoint directory."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
        base = tempfile.mkdtemp(prefix="reqlens-")
        spark.sparkContext.setCheckpointDir(os.path.join(base, "checkpoints"))
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return os.path.join(base, "reqlens-jobs", f"{name}-{uuid.uuid4().hex}")


# ---------------------------------------------------------------- reports

def top_users(spark, tables_dir):
    d = DEFAULTS
    return leaderboards.top_users(requests(spark, tables_dir), api_keys(spark, tables_dir), d.as_of, d.period, d.k)


def top_anonymous(spark, tables_dir):
    d = DEFAULTS
    return leaderboards.top_anonymous(requests(spark, tables_dir), d.as_of, d.period, d.k)


def key_limit_usage(spark, tables_dir):
    return usage.key_limit_usage(all_requests(spark, tables_dir), api_keys(spark, tables_dir))


def registry_traffic_audit(spark, tables_dir):
    return usage.registry_traffic_audit(all_requests(spark, tables_dir), api_keys(spark, tables_dir))


def outage_episodes(spark, tables_dir):
    return outages.outage_episodes(all_requests(spark, tables_dir))


def search_terms(spark, tables_dir):
    return searches.search_terms(all_requests(spark, tables_dir))


def anonymous_key_holders(spark, tables_dir):
    return usage.anonymous_key_holders(requests(spark, tables_dir), api_keys(spark, tables_dir))


def traffic_by_country(spark, tables_dir):
    return usage.traffic_by_country(requests(spark, tables_dir), lookups(spark, tables_dir))


def referrer_domains(spark, tables_dir):
    d = DEFAULTS
    return usage.referrer_domains(all_requests(spark, tables_dir), d.as_of, d.period, d.k)


def endpoint_health(spark, tables_dir):
    return endpoints.endpoint_health(requests(spark, tables_dir))


def usage_timeline(spark, tables_dir):
    d = DEFAULTS
    return timelines.usage_timeline(requests(spark, tables_dir), d.as_of, d.period)


def user_status_breakdown(spark, tables_dir):
    d = DEFAULTS
    return breakdowns.user_status_breakdown(requests(spark, tables_dir, d.api_key), d.api_key, d.as_of, d.period)


def bucket_status_breakdown(spark, tables_dir):
    d = DEFAULTS
    return breakdowns.bucket_status_breakdown(requests(spark, tables_dir), d.bucket, d.as_of, d.period)


def user_timeline(spark, tables_dir):
    d = DEFAULTS
    return timelines.user_timeline(requests(spark, tables_dir, d.api_key), d.api_key, d.as_of, d.period)


def bucket_timeline(spark, tables_dir):
    d = DEFAULTS
    return timelines.bucket_timeline(requests(spark, tables_dir), d.bucket, d.as_of, d.period)


def bucket_top_ip(spark, tables_dir):
    d = DEFAULTS
    return dimensions.bucket_top_ip(requests(spark, tables_dir), d.bucket, d.as_of, d.period)


def user_recent_urls(spark, tables_dir):
    d = DEFAULTS
    return dimensions.user_recent_urls(requests(spark, tables_dir, d.api_key), d.api_key, d.as_of, d.period, d.k)


def bucket_recent_urls(spark, tables_dir):
    d = DEFAULTS
    return dimensions.bucket_recent_urls(requests(spark, tables_dir), d.bucket, d.as_of, d.period, d.k)


def user_top_agents(spark, tables_dir):
    d = DEFAULTS
    return dimensions.user_top_agents(requests(spark, tables_dir, d.api_key), d.api_key, d.as_of, d.period, d.k)


def user_top_referrers(spark, tables_dir):
    d = DEFAULTS
    return dimensions.user_top_referrers(requests(spark, tables_dir, d.api_key), d.api_key, d.as_of, d.period, d.k)


def bucket_top_agents(spark, tables_dir):
    d = DEFAULTS
    return dimensions.bucket_top_agents(requests(spark, tables_dir), d.bucket, d.as_of, d.period, d.k)


def bucket_top_referrers(spark, tables_dir):
    d = DEFAULTS
    return dimensions.bucket_top_referrers(requests(spark, tables_dir), d.bucket, d.as_of, d.period, d.k)


def top_agents(spark, tables_dir):
    d = DEFAULTS
    return dimensions.top_agents(requests(spark, tables_dir), d.as_of, d.period, d.k)


def top_referrers(spark, tables_dir):
    d = DEFAULTS
    return dimensions.top_referrers(requests(spark, tables_dir), d.as_of, d.period, d.k)


def approx_top_agents(spark, tables_dir):
    d = DEFAULTS
    return heavy_hitters.approx_top_agents(requests(spark, tables_dir), d.as_of, d.period, d.k)


def approx_top_referrers(spark, tables_dir):
    d = DEFAULTS
    return heavy_hitters.approx_top_referrers(requests(spark, tables_dir), d.as_of, d.period, d.k)


# ---------------------------------------------------------------- presentation

def user_status_pivot(spark, tables_dir):
    d = DEFAULTS
    return timelines.user_status_pivot(requests(spark, tables_dir, d.api_key), d.api_key, d.as_of, d.period)


def bucket_status_pivot(spark, tables_dir):
    d = DEFAULTS
    return timelines.bucket_status_pivot(requests(spark, tables_dir), d.bucket, d.as_of, d.period)


def top_users_page(spark, tables_dir):
    d = DEFAULTS
    board = leaderboards.top_users(requests(spark, tables_dir), api_keys(spark, tables_dir), d.as_of, d.period,
                                   bundles.BOARD_DEPTH)
    return boards.leaderboard_page(board, "api_key", d.page, d.page_size)


def top_anonymous_page(spark, tables_dir):
    d = DEFAULTS
    board = leaderboards.top_anonymous(requests(spark, tables_dir), d.as_of, d.period, bundles.BOARD_DEPTH)
    return boards.leaderboard_page(board, "bucket", d.page, d.page_size)


def user_success_tiers(spark, tables_dir):
    board = top_users(spark, tables_dir)
    return boards.success_tiers(board).select("api_key", "request_count", "success_rate", "tier")


def anonymous_success_tiers(spark, tables_dir):
    board = top_anonymous(spark, tables_dir)
    return boards.success_tiers(board).select("bucket", "request_count", "success_rate", "tier")


def user_labels(spark, tables_dir):
    labelled = boards.user_labels(top_users(spark, tables_dir))
    return labelled.select("api_key", "name", "email", "organization", "request_count", "display_name", "contact")


def status_labels(spark, tables_dir):
    return breakdowns.status_labels(user_status_breakdown(spark, tables_dir))


def top_ip_per_bucket(spark, tables_dir):
    d = DEFAULTS
    out = geo.top_ip_per_bucket(requests(spark, tables_dir), d.as_of, d.period, d.k)
    return out.select("bucket", "ip_sample", "top_ip", "resolved_ip", "request_count")


def anonymous_labels(spark, tables_dir):
    d = DEFAULTS
    out = geo.anonymous_labels(requests(spark, tables_dir), lookups(spark, tables_dir), d.as_of, d.period, d.k)
    return out.select("bucket", "resolved_ip", "display_name", "details")


def bucket_profile(spark, tables_dir):
    d = DEFAULTS
    return geo.bucket_profile(requests(spark, tables_dir), lookups(spark, tables_dir), d.bucket, d.as_of, d.period)


def user_profile(spark, tables_dir):
    return registry.user_profile(api_keys(spark, tables_dir), DEFAULTS.api_key)


def user_board(spark, tables_dir):
    d = DEFAULTS
    return bundles.user_board(requests(spark, tables_dir), api_keys(spark, tables_dir), d.as_of, d.period)


def anonymous_board(spark, tables_dir):
    d = DEFAULTS
    return bundles.anonymous_board(requests(spark, tables_dir), lookups(spark, tables_dir), d.as_of, d.period)


def overview_report(spark, tables_dir):
    d = DEFAULTS
    return bundles.overview_report(requests(spark, tables_dir), api_keys(spark, tables_dir), d.as_of, d.period)


def key_drilldown_report(spark, tables_dir):
    d = DEFAULTS
    return bundles.key_drilldown_report(requests(spark, tables_dir, d.api_key), d.api_key, d.as_of, d.period)


def bucket_drilldown_report(spark, tables_dir):
    d = DEFAULTS
    return bundles.bucket_drilldown_report(requests(spark, tables_dir), d.bucket, d.as_of, d.period)


# ---------------------------------------------------------------- geolocation

def geo_enrich(spark, tables_dir):
    d = DEFAULTS
    return geo.geo_enrich(requests(spark, tables_dir), lookups(spark, tables_dir), d.as_of, d.period)


def ips_needing_lookup(spark, tables_dir):
    d = DEFAULTS
    return geo.ips_needing_lookup(requests(spark, tables_dir), lookups(spark, tables_dir), d.as_of, d.period)


def locate_requests(spark, tables_dir):
    return geo.locate_requests(requests(spark, tables_dir), lookups(spark, tables_dir))


def current_ip_locations(spark, tables_dir):
    """Upsert every lookup answer into a current-location table; return the table read back."""
    out = os.path.join(work_dir(spark, "current_ip_locations"), "ip_locations")
    geo.write_ip_locations(lookups(spark, tables_dir), out, "all")
    return geo.read_ip_locations(spark, out)


# ---------------------------------------------------------------- registry

def list_api_keys(spark, tables_dir):
    return registry.list_api_keys(api_keys(spark, tables_dir))


def count_api_keys(spark, tables_dir):
    return registry.count_api_keys(api_keys(spark, tables_dir))


def registry_by_key(spark, tables_dir):
    return registry.registry_by_key(api_keys(spark, tables_dir))


def rejected_key_edits(spark, tables_dir):
    return registry.rejected_key_edits(edits(spark, tables_dir))


def apply_key_edits(spark, tables_dir):
    """Write a new registry snapshot and the rejected edits; return the snapshot read back."""
    out = work_dir(spark, "apply_key_edits")
    source = t.table_path(tables_dir, t.REGISTRY_TABLE)
    e = edits(spark, tables_dir)
    registry.rejected_key_edits(e).write.parquet(os.path.join(out, "rejected"))
    snapshot = os.path.join(out, "registry")
    registry.write_registry_snapshot(registry.apply_key_edits(api_keys(spark, tables_dir), e), snapshot, source)
    return spark.read.schema(schemas.REGISTRY).parquet(snapshot)


def registry_history(spark, tables_dir):
    """Write the registry's versions and the rejected edits; return the versions with the traffic of both logs."""
    out = work_dir(spark, "registry_history")
    e = edits(spark, tables_dir)
    registry.rejected_key_edits(e).write.parquet(os.path.join(out, "rejected"))
    versions = key_history.registry_versions(api_keys(spark, tables_dir), e)
    table = os.path.join(out, "versions")
    versions.write.parquet(table)
    return key_history.registry_history(spark.read.schema(versions.schema).parquet(table), all_requests(spark, tables_dir))


# ---------------------------------------------------------------- writing jobs

def ingest_request_log(spark, tables_dir):
    """Write the canonical log and quarantine; return the canonical log read back."""
    out = work_dir(spark, "ingest")
    raw = t.read_raw_requests(spark, t.table_path(tables_dir, t.RAW_REQUESTS_TABLE))
    log_path = os.path.join(out, "requests")
    request_log.ingest_request_log(raw, log_path, os.path.join(out, "invalid_requests"), "all")
    return t.read_requests(spark, log_path)


def _load_all(spark, tables_dir, store, n):
    """Load the log in ``n`` deliveries, the first one twice."""
    raw = t.read_raw_requests(spark, t.table_path(tables_dir, t.RAW_REQUESTS_TABLE))
    parts = request_log.deliveries(raw, n)
    for i in [*range(n), 0]:
        log_store.load_requests(parts[i], store, f"delivery-{i}")


def incremental_log_load(spark, tables_dir):
    """Load the log in three deliveries and return each date's totals in the log, the rollup and the quarantine."""
    store = work_dir(spark, "incremental_log_load")
    _load_all(spark, tables_dir, store, 3)
    return log_store.daily_totals(spark, store)


def compact_request_log(spark, tables_dir):
    """Load the log in ten deliveries, merge their parts, and return each date's totals and parts before and after."""
    store = work_dir(spark, "compact_request_log")
    _load_all(spark, tables_dir, store, 10)
    before = log_store.parts_per_date(spark, store).withColumnRenamed("parts", "parts_before")
    log_store.compact(spark, store)
    _load_all(spark, tables_dir, store, 10)
    after = log_store.parts_per_date(spark, store).withColumnRenamed("parts", "parts_after")
    totals = log_store.daily_totals(spark, store).select("event_date", "row_count", "request_count")
    return totals.join(before, "event_date", "left").join(after, "event_date", "left")


def expire_request_log(spark, tables_dir):
    """Load the log in three deliveries, drop expired dates after each, and return what is kept of every date."""
    store = work_dir(spark, "expire_request_log")
    raw = t.read_raw_requests(spark, t.table_path(tables_dir, t.RAW_REQUESTS_TABLE))
    for i, part in enumerate(request_log.deliveries(raw, 3)):
        log_store.load_requests(part, store, f"delivery-{i}")
        log_store.expire(spark, store, DEFAULTS.keep_days)
    return log_store.retained_totals(spark, store, DEFAULTS.keep_days)


def caller_window_summary(spark, tables_dir):
    """Store hourly summaries of the log in two deliveries; return those of every caller over all hours."""
    out = os.path.join(work_dir(spark, "caller_window_summary"), "summaries")
    raw = t.read_raw_requests(spark, t.table_path(tables_dir, t.RAW_REQUESTS_TABLE))
    for i, part in enumerate(request_log.deliveries(raw, 2)):
        summaries = caller_summary.hourly_summaries(request_log.normalize_requests(part))
        caller_summary.write_summaries(summaries, out, f"delivery-{i}")
    return caller_summary.caller_window_summary(caller_summary.read_summaries(spark, out))


def invalid_request_rows(spark, tables_dir):
    raw = t.read_raw_requests(spark, t.table_path(tables_dir, t.RAW_REQUESTS_TABLE))
    return request_log.invalid_request_rows(raw)


def export_top_users(spark, tables_dir):
    d = DEFAULTS
    out = os.path.join(work_dir(spark, "export_top_users"), "top_users")
    board = top_users(spark, tables_dir)
    export.export_report(board, out, d.period, d.as_of)
    return export.read_export(spark, out, export.stamped_schema(board.schema))


def backfill_top_users(spark, tables_dir):
    d = DEFAULTS
    out = os.path.join(work_dir(spark, "backfill_top_users"), "history")
    history = backfill.backfill_top_users(requests(spark, tables_dir), d.backfill_start, d.backfill_end, d.k)
    backfill.write_backfill(history, out, d.backfill_start, d.backfill_end)
    return backfill.read_backfill(spark, out)


def hourly_usage_rollup(spark, tables_dir):
    out = os.path.join(work_dir(spark, "hourly_usage_rollup"), "rollup")
    rollup.write_rollup(rollup.hourly_usage_rollup(requests(spark, tables_dir)), out, "all")
    return rollup.read_rollup(spark, out)


# ---------------------------------------------------------------- streams

def _raw_stream(spark, tables_dir):
    return stream_raw_requests(spark, t.table_path(tables_dir, t.RAW_REQUESTS_TABLE))


def stream_ingest_request_log(spark, tables_dir):
    out = work_dir(spark, "stream_ingest")
    log_path = os.path.join(out, "requests")
    q = stream_ingest.start_ingest(_raw_stream(spark, tables_dir), log_path, os.path.join(out, "checkpoint"))
    q.awaitTermination()
    return t.read_requests(spark, log_path)


def _stream_timeline(spark, tables_dir, scope):
    out = work_dir(spark, f"stream_{scope}_timeline")
    table = os.path.join(out, "timeline")
    q = stream_aggregates.start_timeline(_raw_stream(spark, tables_dir), table,
                                         os.path.join(out, "checkpoint"), DEFAULTS.stream_grain, scope)
    q.awaitTermination()
    return stream_aggregates.read_timeline(spark, table, scope)


def stream_usage_timeline(spark, tables_dir):
    return _stream_timeline(spark, tables_dir, "all")


def stream_key_timeline(spark, tables_dir):
    return _stream_timeline(spark, tables_dir, "key")


def stream_bucket_timeline(spark, tables_dir):
    return _stream_timeline(spark, tables_dir, "bucket")


def stream_hourly_rollup(spark, tables_dir):
    out = work_dir(spark, "stream_hourly_rollup")
    table = os.path.join(out, "rollup")
    q = stream_aggregates.start_hourly_rollup(_raw_stream(spark, tables_dir), table, os.path.join(out, "checkpoint"))
    q.awaitTermination()
    return rollup.read_rollup(spark, table)


def _stream_board(spark, tables_dir, name, spec):
    out = work_dir(spark, name)
    store = os.path.join(out, "store")
    q = stream_boards.start_board(_raw_stream(spark, tables_dir), store, os.path.join(out, "checkpoint"), spec,
                                  DEFAULTS.period)
    q.awaitTermination()
    return stream_boards.read_current_report(spark, store)


def stream_top_users(spark, tables_dir):
    d = DEFAULTS
    spec = stream_boards.users_board(api_keys(spark, tables_dir), d.period, d.k)
    return _stream_board(spark, tables_dir, "stream_top_users", spec)


def stream_top_anonymous(spark, tables_dir):
    d = DEFAULTS
    return _stream_board(spark, tables_dir, "stream_top_anonymous", stream_boards.anonymous_board(d.period, d.k))


def stream_top_agents(spark, tables_dir):
    d = DEFAULTS
    return _stream_board(spark, tables_dir, "stream_top_agents", stream_boards.values_board("user_agent", d.k))


def stream_top_referrers(spark, tables_dir):
    d = DEFAULTS
    return _stream_board(spark, tables_dir, "stream_top_referrers", stream_boards.values_board("referrer", d.k))


def stream_ips_needing_lookup(spark, tables_dir):
    out = work_dir(spark, "stream_ips_needing_lookup")
    store = os.path.join(out, "sightings")
    q = stream_lookups.start_lookups(_raw_stream(spark, tables_dir), lookups(spark, tables_dir), store,
                                     os.path.join(out, "checkpoint"))
    q.awaitTermination()
    return stream_lookups.read_lookups_due(spark, store)


def stream_apply_key_edits(spark, tables_dir):
    out = work_dir(spark, "stream_apply_key_edits")
    store = os.path.join(out, "store")
    edit_stream = stream_key_edits(spark, t.table_path(tables_dir, t.KEY_EDITS_TABLE))
    q = stream_registry.start_key_edits(edit_stream, store, os.path.join(out, "checkpoint"))
    q.awaitTermination()
    return stream_registry.read_registry_snapshot(api_keys(spark, tables_dir), store)
