"""Small hand-built inputs for golden tests.

The rows below are made up for the tests. They pin the window edges (the
lower edge is strict), weights, tie-breaks, half-up rounding on binary
doubles, exact bucket matching and malformed indexes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from reqlens.sources import schemas
from reqlens.sources.request_log import normalize_requests

UTC = dt.timezone.utc
AS_OF = "2024-01-02 12:02:30"

# time, api_key, index_key, ip, url, user_agent, referrer, response_ms, status, weight
GOLDEN_ROWS = [
    ("11:02:30", "kA", "kA_200", "10.9.9.9", "/old", "curl", "", 999.0, 200.0, 50),
    ("11:02:31", "kA", "kA_200", "10.9.9.9", "/a", "curl", "r1", 100.0, 200.0, 10),
    ("11:04:59", "kA", "kA_500", "10.9.9.9", "/b", "curl", "", 300.0, 500.0, 1),
    ("11:05:00", "kA", "kA_200", "10.9.9.9", "/a", "py", "r1", 50.0, 200.0, 5),
    ("11:10:00", "", "anon_1_200", "10.0.0.1", "/x", "bot", "", 10.0, 200.0, 6),
    ("11:11:00", "", "anon_1_200", "10.0.0.2", "/x", "bot", "", 20.0, 200.0, 4),
    ("11:12:00", "", "anon_1_429", "10.0.0.2", "", "bot", "r2", 5.0, 429.0, 4),
    ("11:20:00", "", "anon_20_200", "10.0.0.9", "/y", "bot", "", 40.0, 200.0, 9),
    ("11:30:00", "kB", "kB_304", "10.9.9.8", "/c", "", "", 20.0, 304.0, 16),
    ("11:40:00", "", "anon_9_200", "", "/z", "", "", 1.005, 200.0, 1),
    ("11:45:00", "", "junk", "10.0.0.7", "/j", "bot", "", 70.0, 404.0, 2),
    ("12:02:31", "kA", "kA_200", "10.9.9.9", "/new", "curl", "", 999.0, 200.0, 50),
]


def at(clock: str, day: str = "2024-01-02") -> dt.datetime:
    return dt.datetime.fromisoformat(f"{day} {clock}").replace(tzinfo=UTC)


def raw_frame(spark: SparkSession, rows) -> DataFrame:
    """Raw log rows from (time, key, index, ip, url, agent, referrer, ms, status, weight) tuples."""
    data = [
        (at(t) if isinstance(t, str) else t, index, key, ip, url, "family", "miss", agent, ref, ms, status, w)
        for (t, key, index, ip, url, agent, ref, ms, status, w) in rows
    ]
    return spark.createDataFrame(data, schemas.RAW_REQUESTS)


def golden_log(spark: SparkSession) -> DataFrame:
    return normalize_requests(raw_frame(spark, GOLDEN_ROWS))


def golden_registry(spark: SparkSession) -> DataFrame:
    """A registry that holds kA only, with an empty name."""
    row = (1, "kA", "a@example.org", "", "", True, 10, 1000, None, at("00:00:00", "2023-01-01"), None, False)
    return spark.createDataFrame([row], schemas.REGISTRY)
