"""Readers for the input tables, each with its explicit schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reqlens.sources import schemas

RAW_REQUESTS_TABLE = "request_log"
RAW_WEB_REQUESTS_TABLE = "web_request_log"
REGISTRY_TABLE = "api_keys_archive"
KEY_EDITS_TABLE = "key_edits"
IP_LOOKUPS_TABLE = "ip_lookups"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_raw_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.RAW_REQUESTS).parquet(path)


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.REGISTRY).parquet(path)


def read_key_edits(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.KEY_EDITS).parquet(path)


def read_ip_lookups(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.IP_LOOKUPS).parquet(path)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """The canonical log (date-partitioned), whichever ingest wrote it.

    Only the canonical columns are kept, so a log also partitioned by the
    stream's batch id reads the same.
    """
    columns = [f.name for f in schemas.REQUESTS.fields]
    return spark.read.schema(schemas.REQUESTS).parquet(path).select(*columns)
