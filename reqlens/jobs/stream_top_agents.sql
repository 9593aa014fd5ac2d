-- The streamed top agents at the latest event time, period 'day', k 10.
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
w AS (
  SELECT * FROM requests
  WHERE ts > (SELECT max(ts) FROM requests) - INTERVAL 1 DAY AND ts <= (SELECT max(ts) FROM requests)
),
t AS (
  SELECT user_agent, CAST(sum(weight) AS BIGINT) AS request_count FROM w WHERE user_agent <> ''
  GROUP BY user_agent ORDER BY request_count DESC, user_agent ASC LIMIT 10
)
SELECT * FROM t ORDER BY request_count DESC, user_agent
