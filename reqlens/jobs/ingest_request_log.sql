-- The canonical log: named, typed slots with the derived bucket and UTC date.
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
)
SELECT ts, index_key, api_key, ip, url, user_agent, referrer, response_ms, status_code, weight, bucket,
  CAST(ts AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM requests
