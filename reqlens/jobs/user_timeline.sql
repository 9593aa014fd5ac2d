-- One key's traffic per hour bucket and status.
-- (NaN is tested on its text form: DuckDB folds isnan() to false from Parquet statistics.)
-- Parameters: as_of 2025-06-08 12:00:00 UTC, period 'day' (86400 s, 1 hour grain), api_key 'ak17dbb1e0d2656dbfb43e4714db1ad4'.
WITH requests AS (
  SELECT
    "timestamp" AS ts,
    index1 AS index_key,
    coalesce(blob1, '') AS api_key,
    coalesce(blob2, '') AS ip,
    coalesce(blob3, '') AS url,
    coalesce(blob6, '') AS user_agent,
    coalesce(blob7, '') AS referrer,
    CASE WHEN CAST(double1 AS VARCHAR) ILIKE '%nan' THEN NULL ELSE double1 END AS response_ms,
    TRY_CAST(trunc(double2) AS INTEGER) AS status_code,
    _sample_interval AS weight,
    NULLIF(regexp_extract(index1, '^(anon_[0-9]+)_', 1), '') AS bucket
  FROM request_log
),
w AS (
  SELECT * FROM requests
  WHERE ts > TIMESTAMPTZ '2025-06-07 12:00:00+00' AND ts <= TIMESTAMPTZ '2025-06-08 12:00:00+00'
),
user_rows AS (SELECT * FROM w WHERE api_key = 'ak17dbb1e0d2656dbfb43e4714db1ad4'),
t AS (
  SELECT to_timestamp(CAST((epoch_us(ts) // 3600000000) * 3600 AS DOUBLE)) AS bucket_ts, status_code, CAST(sum(weight) AS BIGINT) AS request_count,
    floor((sum(response_ms * weight) / NULLIF(sum(weight), 0)) * 100 + 0.5) / 100 AS avg_response_ms
  FROM user_rows GROUP BY ALL
)
SELECT * FROM t ORDER BY bucket_ts, status_code
