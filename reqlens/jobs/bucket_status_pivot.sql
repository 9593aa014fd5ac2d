-- One bucket's timeline as a zero-filled status grid.
-- (NaN is tested on its text form: DuckDB folds isnan() to false from Parquet statistics.)
-- Parameters: as_of 2025-06-08 12:00:00 UTC, period 'day' (86400 s, 1 hour grain), bucket 'anon_37'.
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
bucket_rows AS (SELECT * FROM w WHERE api_key = '' AND bucket = 'anon_37'),
t AS (
  SELECT to_timestamp(CAST((epoch_us(ts) // 3600000000) * 3600 AS DOUBLE)) AS bucket_ts, status_code, CAST(sum(weight) AS BIGINT) AS request_count,
    floor((sum(response_ms * weight) / NULLIF(sum(weight), 0)) * 100 + 0.5) / 100 AS avg_response_ms
  FROM bucket_rows GROUP BY ALL
)
SELECT bucket_ts,
  CAST(sum(CASE WHEN status_code = 200 THEN request_count ELSE 0 END) AS BIGINT) AS status_200,
  CAST(sum(CASE WHEN status_code = 201 THEN request_count ELSE 0 END) AS BIGINT) AS status_201,
  CAST(sum(CASE WHEN status_code = 304 THEN request_count ELSE 0 END) AS BIGINT) AS status_304,
  CAST(sum(CASE WHEN status_code = 400 THEN request_count ELSE 0 END) AS BIGINT) AS status_400,
  CAST(sum(CASE WHEN status_code = 404 THEN request_count ELSE 0 END) AS BIGINT) AS status_404,
  CAST(sum(CASE WHEN status_code = 429 THEN request_count ELSE 0 END) AS BIGINT) AS status_429,
  CAST(sum(CASE WHEN status_code = 500 THEN request_count ELSE 0 END) AS BIGINT) AS status_500,
  CAST(sum(CASE WHEN status_code = 503 THEN request_count ELSE 0 END) AS BIGINT) AS status_503
FROM t GROUP BY bucket_ts ORDER BY bucket_ts
