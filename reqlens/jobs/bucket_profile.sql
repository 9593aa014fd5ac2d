-- One-row identity of a bucket.
-- (NaN is tested on its text form: DuckDB folds isnan() to false from Parquet statistics.)
-- Parameters: as_of 2025-06-08 12:00:00 UTC, period 'day' (86400 s, 1 hour grain), bucket 'anon_37', ttl 1 hour.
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
  SELECT ip, CAST(sum(weight) AS BIGINT) AS request_count FROM bucket_rows WHERE ip <> ''
  GROUP BY ip ORDER BY request_count DESC, ip ASC LIMIT 1
),
fresh AS (
  SELECT ip, status AS geo_status,
    CASE WHEN status = 'fail' THEN NULL ELSE country END AS country,
    CASE WHEN status = 'fail' THEN NULL ELSE region_name END AS region_name,
    CASE WHEN status = 'fail' THEN NULL ELSE city END AS city,
    CASE WHEN status = 'fail' THEN NULL ELSE isp END AS isp,
    CASE WHEN status = 'fail' THEN NULL ELSE org END AS org,
    fetched_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ip ORDER BY fetched_at DESC, status DESC NULLS LAST, message DESC NULLS LAST,
        country DESC NULLS LAST, country_code DESC NULLS LAST, region DESC NULLS LAST,
        region_name DESC NULLS LAST, city DESC NULLS LAST, zip DESC NULLS LAST, lat DESC NULLS LAST,
        lon DESC NULLS LAST, timezone DESC NULLS LAST, isp DESC NULLS LAST, org DESC NULLS LAST,
        asn DESC NULLS LAST) AS rn
    FROM ip_lookups
    WHERE fetched_at > TIMESTAMPTZ '2025-06-08 12:00:00+00' - INTERVAL 1 HOUR AND fetched_at <= TIMESTAMPTZ '2025-06-08 12:00:00+00'
  ) WHERE rn = 1
),
probe AS (SELECT 'anon_37' AS bucket),
prof AS (
  SELECT p.bucket, t.ip,
    coalesce(NULLIF(f.org, ''), NULLIF(f.isp, '')) AS org_,
    NULLIF(concat_ws(', ', NULLIF(f.city, ''), NULLIF(f.region_name, ''), NULLIF(f.country, '')), '') AS loc_
  FROM probe p LEFT JOIN t ON TRUE LEFT JOIN fresh f ON f.ip = t.ip
)
SELECT bucket, coalesce(ip, bucket) AS display_name,
  CASE WHEN ip IS NULL THEN 'Anonymous User Group'
    WHEN org_ IS NOT NULL AND loc_ IS NOT NULL THEN org_ || ' • ' || loc_
    WHEN org_ IS NOT NULL THEN org_ WHEN loc_ IS NOT NULL THEN loc_
    ELSE 'Anonymous User Group' END AS details
FROM prof
