-- One key's status breakdown with phrases, classes and outcomes.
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
b_counts AS (
  SELECT status_code, CAST(sum(weight) AS BIGINT) AS request_count FROM user_rows GROUP BY status_code
),
b AS (
  SELECT status_code, request_count,
    floor((CAST(request_count AS DOUBLE) / NULLIF(sum(request_count) OVER (), 0)) * 10000 + 0.5) / 100 AS percentage
  FROM b_counts
)
SELECT status_code, request_count, percentage,
  CASE status_code WHEN 200 THEN 'OK' WHEN 201 THEN 'Created' WHEN 204 THEN 'No Content' WHEN 301 THEN 'Moved Permanently' WHEN 302 THEN 'Found' WHEN 304 THEN 'Not Modified' WHEN 400 THEN 'Bad Request' WHEN 401 THEN 'Unauthorized' WHEN 403 THEN 'Forbidden' WHEN 404 THEN 'Not Found' WHEN 429 THEN 'Rate Limited' WHEN 500 THEN 'Internal Server Error' WHEN 502 THEN 'Bad Gateway' WHEN 503 THEN 'Service Unavailable' ELSE 'Unknown' END AS status_label,
  CASE WHEN status_code BETWEEN 200 AND 299 THEN '2xx' WHEN status_code BETWEEN 300 AND 399 THEN '3xx'
    WHEN status_code BETWEEN 400 AND 499 THEN '4xx' ELSE 'other' END AS status_class,
  CASE WHEN status_code BETWEEN 200 AND 299 THEN 'success' WHEN status_code >= 400 THEN 'error'
    ELSE 'other' END AS outcome
FROM b ORDER BY request_count DESC, status_code
