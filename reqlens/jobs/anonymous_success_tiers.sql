-- Anonymous board rows graded by success rate.
-- (NaN is tested on its text form: DuckDB folds isnan() to false from Parquet statistics.)
-- Parameters: as_of 2025-06-08 12:00:00 UTC, period 'day' (86400 s, 1 hour grain), k 10.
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
  SELECT * FROM anon_sums ORDER BY n DESC, bucket ASC LIMIT 10
),
top_anonymous AS (
  SELECT t.bucket, NULLIF(s.sample, '') AS ip_sample,
    CAST(t.n AS BIGINT) AS request_count,
    floor((t.n / 86400.0) * 100 + 0.5) / 100 AS requests_per_second,
    floor((t.lat / NULLIF(t.n, 0)) * 100 + 0.5) / 100 AS avg_response_ms,
    floor((CAST(t.ok AS DOUBLE) / NULLIF(t.n, 0)) * 10000 + 0.5) / 100 AS success_rate
  FROM anon_top t JOIN anon_sample s USING (bucket)
)
SELECT bucket, request_count, success_rate, CASE WHEN success_rate >= 95 THEN 'good' WHEN success_rate >= 80 THEN 'warn' ELSE 'bad' END AS tier FROM top_anonymous
ORDER BY request_count DESC, bucket
