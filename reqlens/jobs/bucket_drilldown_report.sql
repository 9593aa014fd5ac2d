-- Everything shown for one bucket, flattened.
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
tl AS (
  SELECT to_timestamp(CAST((epoch_us(ts) // 3600000000) * 3600 AS DOUBLE)) AS bucket_ts, status_code, CAST(sum(weight) AS BIGINT) AS request_count,
    floor((sum(response_ms * weight) / NULLIF(sum(weight), 0)) * 100 + 0.5) / 100 AS avg_response_ms
  FROM bucket_rows GROUP BY ALL
),
bd_counts AS (
  SELECT status_code, CAST(sum(weight) AS BIGINT) AS request_count FROM bucket_rows GROUP BY status_code
),
bd AS (
  SELECT status_code, request_count,
    floor((CAST(request_count AS DOUBLE) / NULLIF(sum(request_count) OVER (), 0)) * 10000 + 0.5) / 100 AS percentage
  FROM bd_counts
),
ru AS (
  SELECT url, max(ts) AS last_seen FROM bucket_rows WHERE url <> ''
  GROUP BY url ORDER BY last_seen DESC, url ASC LIMIT 10
),
ag AS (
  SELECT user_agent, CAST(sum(weight) AS BIGINT) AS request_count FROM bucket_rows WHERE user_agent <> ''
  GROUP BY user_agent ORDER BY request_count DESC, user_agent ASC LIMIT 10
),
rf AS (
  SELECT referrer, CAST(sum(weight) AS BIGINT) AS request_count FROM bucket_rows WHERE referrer <> ''
  GROUP BY referrer ORDER BY request_count DESC, referrer ASC LIMIT 10
),
tip AS (
  SELECT ip, CAST(sum(weight) AS BIGINT) AS request_count FROM bucket_rows WHERE ip <> ''
  GROUP BY ip ORDER BY request_count DESC, ip ASC LIMIT 1
)
SELECT 'timeline' AS section, strftime(bucket_ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || '|' || coalesce(CAST(status_code AS VARCHAR), '') AS item,
  request_count FROM tl
UNION ALL SELECT 'status_breakdown', coalesce(CAST(status_code AS VARCHAR), ''), request_count FROM bd
UNION ALL SELECT 'recent_urls', url, CAST(NULL AS BIGINT) FROM ru
UNION ALL SELECT 'top_agents', user_agent, request_count FROM ag
UNION ALL SELECT 'top_referrers', referrer, request_count FROM rf
UNION ALL SELECT 'top_ip', ip, request_count FROM tip
