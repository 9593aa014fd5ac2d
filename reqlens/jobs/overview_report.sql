-- The overview flattened into sections.
-- (NaN is tested on its text form: DuckDB folds isnan() to false from Parquet statistics.)
-- Parameters: as_of 2025-06-08 12:00:00 UTC, period 'day' (86400 s, 1 hour grain).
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
user_sums AS (
  SELECT api_key, sum(weight) AS n, sum(response_ms * weight) AS lat,
    sum(CASE WHEN status_code BETWEEN 200 AND 299 THEN weight ELSE 0 END) AS ok
  FROM w WHERE api_key <> '' GROUP BY api_key
),
user_top AS (
  SELECT * FROM user_sums ORDER BY n DESC, api_key ASC LIMIT 100
),
owners AS (
  SELECT api_key, name, email, organization FROM (
    SELECT *, row_number() OVER (PARTITION BY api_key ORDER BY id DESC) AS rn FROM api_keys_archive
  ) WHERE rn = 1
),
top_users AS (
  SELECT t.api_key, NULLIF(o.name, '') AS name, NULLIF(o.email, '') AS email,
    NULLIF(o.organization, '') AS organization,
    CAST(t.n AS BIGINT) AS request_count,
    floor((t.n / 86400.0) * 100 + 0.5) / 100 AS requests_per_second,
    floor((t.lat / NULLIF(t.n, 0)) * 100 + 0.5) / 100 AS avg_response_ms,
    floor((CAST(t.ok AS DOUBLE) / NULLIF(t.n, 0)) * 10000 + 0.5) / 100 AS success_rate
  FROM user_top t LEFT JOIN owners o USING (api_key)
),
anon_parts AS (
  SELECT bucket, index_key, ip, status_code, sum(weight) AS n, sum(response_ms * weight) AS lat,
    sum(CASE WHEN status_code BETWEEN 200 AND 299 THEN weight ELSE 0 END) AS ok
  FROM w WHERE api_key = '' AND bucket IS NOT NULL
  GROUP BY bucket, index_key, ip, status_code
),
anon_sums AS (
  SELECT bucket, sum(n) AS n, sum(lat) AS lat, sum(ok) AS ok FROM anon_parts GROUP BY bucket
),
anon_sample AS (
  SELECT bucket, ip AS sample FROM (
    SELECT bucket, ip, row_number() OVER (PARTITION BY bucket ORDER BY n DESC, ip ASC) AS rn FROM anon_parts
  ) WHERE rn = 1
),
anon_top AS (
  SELECT * FROM anon_sums ORDER BY n DESC, bucket ASC LIMIT 100
),
top_anonymous AS (
  SELECT t.bucket, NULLIF(s.sample, '') AS ip_sample,
    CAST(t.n AS BIGINT) AS request_count,
    floor((t.n / 86400.0) * 100 + 0.5) / 100 AS requests_per_second,
    floor((t.lat / NULLIF(t.n, 0)) * 100 + 0.5) / 100 AS avg_response_ms,
    floor((CAST(t.ok AS DOUBLE) / NULLIF(t.n, 0)) * 10000 + 0.5) / 100 AS success_rate
  FROM anon_top t JOIN anon_sample s USING (bucket)
),
timeline AS (
  SELECT to_timestamp(CAST((epoch_us(ts) // 3600000000) * 3600 AS DOUBLE)) AS bucket_ts, CAST(sum(weight) AS BIGINT) AS request_count,
    floor((sum(response_ms * weight) / NULLIF(sum(weight), 0)) * 100 + 0.5) / 100 AS avg_response_ms
  FROM w GROUP BY ALL
),
agents AS (
  SELECT user_agent, CAST(sum(weight) AS BIGINT) AS request_count FROM w WHERE user_agent <> ''
  GROUP BY user_agent ORDER BY request_count DESC, user_agent ASC LIMIT 10
),
referrers AS (
  SELECT referrer, CAST(sum(weight) AS BIGINT) AS request_count FROM w WHERE referrer <> ''
  GROUP BY referrer ORDER BY request_count DESC, referrer ASC LIMIT 10
)
SELECT 'top_users' AS section, api_key AS item, request_count FROM top_users
UNION ALL SELECT 'top_anonymous', bucket, request_count FROM top_anonymous
UNION ALL SELECT 'usage_timeline', strftime(bucket_ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), request_count FROM timeline
UNION ALL SELECT 'top_agents', user_agent, request_count FROM agents
UNION ALL SELECT 'top_referrers', referrer, request_count FROM referrers
