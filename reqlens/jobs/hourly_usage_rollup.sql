-- Hourly additive sums per caller scope and status over the whole log.
-- Parameters: as_of 2025-06-08 12:00:00 UTC, period 'day' (86400 s, 1 hour grain){extra}.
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
scoped AS (
  SELECT *,
    to_timestamp(CAST((epoch_us(ts) // 3600000000) * 3600 AS DOUBLE)) AS hour_start,
    CASE WHEN api_key <> '' THEN 'key' WHEN bucket IS NOT NULL THEN 'bucket' ELSE 'other' END AS scope_kind,
    CASE WHEN api_key <> '' THEN api_key WHEN bucket IS NOT NULL THEN bucket ELSE '' END AS scope
  FROM requests
)
SELECT hour_start, scope_kind, scope, status_code, CAST(sum(weight) AS BIGINT) AS request_count,
  sum(response_ms * weight) AS latency_sum, CAST(count(*) AS BIGINT) AS row_count
FROM scoped GROUP BY hour_start, scope_kind, scope, status_code
