"""Compare a Spark result with DuckDB over the same Parquet tables.

Rows are compared as multisets after normalising types: timestamps become
epoch microseconds, dates ISO text, and doubles are rounded to 9 places.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("request_log", "web_request_log", "api_keys_archive", "key_edits", "ip_lookups")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    cur = con.execute(f"SELECT * FROM ({sql}) q")
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    rows = df.select(*cols).collect()
    return df.columns, [tuple(_norm(v) for v in r) for r in rows]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        delta = v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if hasattr(v, "is_integer") and not isinstance(v, bool) and not isinstance(v, int):
        return round(float(v), 9)
    return v


def assert_same(df: DataFrame, tables_dir: str, sql: str) -> None:
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(tables_dir, sql)
    assert s_names == d_names, (s_names, d_names)
    s, d = Counter(s_rows), Counter(d_rows)
    only_spark = list((s - d).elements())[:5]
    only_duck = list((d - s).elements())[:5]
    assert not only_spark and not only_duck, f"spark-only {only_spark}\nduckdb-only {only_duck}"
