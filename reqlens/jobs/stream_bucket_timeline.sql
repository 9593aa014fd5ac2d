-- The streamed timeline after the whole log, 5 minute grain, no time window.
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
SELECT to_timestamp(CAST((epoch_us(ts) // 300000000) * 300 AS DOUBLE)) AS bucket_ts, bucket, status_code, CAST(sum(weight) AS BIGINT) AS request_count,
  floor((sum(response_ms * weight) / NULLIF(sum(weight), 0)) * 100 + 0.5) / 100 AS avg_response_ms
FROM requests WHERE api_key = '' AND bucket IS NOT NULL GROUP BY ALL
