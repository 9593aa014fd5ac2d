-- The anonymous board as listed: top 100 with IPs, labels, tier.
-- (NaN is tested on its text form: DuckDB folds isnan() to false from Parquet statistics.)
-- Parameters: as_of 2025-06-08 12:00:00 UTC, period 'day' (86400 s, 1 hour grain), ttl 1 hour.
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
ip_per_bucket AS (
  SELECT bucket, ip, sum(n) AS ip_n FROM anon_parts WHERE ip <> '' GROUP BY bucket, ip
),
top_ip AS (
  SELECT bucket, ip AS top_ip FROM (
    SELECT bucket, ip, row_number() OVER (PARTITION BY bucket ORDER BY ip_n DESC, ip ASC) AS rn FROM ip_per_bucket
  ) WHERE rn = 1
),
top_ip_per_bucket AS (
  SELECT a.*, t.top_ip, coalesce(t.top_ip, a.ip_sample) AS resolved_ip
  FROM top_anonymous a LEFT JOIN top_ip t USING (bucket)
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
anonymous_labels AS (
  SELECT b.*, coalesce(b.resolved_ip, b.bucket) AS display_name,
    CASE WHEN b.resolved_ip IS NULL THEN 'Multiple IPs'
      WHEN org_ IS NOT NULL AND loc_ IS NOT NULL THEN org_ || ' • ' || loc_
      WHEN org_ IS NOT NULL THEN org_
      WHEN loc_ IS NOT NULL THEN loc_
      ELSE 'IP address' END AS details
  FROM (
    SELECT b.*,
      coalesce(NULLIF(f.org, ''), NULLIF(f.isp, '')) AS org_,
      NULLIF(concat_ws(', ', NULLIF(f.city, ''), NULLIF(f.country, '')), '') AS loc_
    FROM top_ip_per_bucket b LEFT JOIN fresh f ON f.ip = b.resolved_ip
  ) b
)
SELECT CAST(row_number() OVER (ORDER BY request_count DESC, bucket ASC) AS INTEGER) AS rank,
  bucket, ip_sample, top_ip, resolved_ip, display_name, details, request_count, requests_per_second,
  avg_response_ms, success_rate, CASE WHEN success_rate >= 95 THEN 'good' WHEN success_rate >= 80 THEN 'warn' ELSE 'bad' END AS tier
FROM anonymous_labels ORDER BY rank
