-- One bucket's most recent distinct URLs.
-- (NaN is tested on its text form: DuckDB folds isnan() to false from Parquet statistics.)
-- Parameters: as_of 2025-06-08 12:00:00 UTC, period 'day' (86400 s, 1 hour grain), bucket 'anon_37', k 10.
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
  SELECT url, max(ts) AS last_seen FROM bucket_rows WHERE url <> ''
  GROUP BY url ORDER BY last_seen DESC, url ASC LIMIT 10
)
SELECT * FROM t ORDER BY last_seen DESC, url
