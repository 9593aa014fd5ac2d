-- Each request with the last successful location answer at or before it.
WITH answers AS (
  SELECT ip, fetched_at, country_code, region_name, city FROM (
    SELECT *, row_number() OVER (PARTITION BY ip, fetched_at
      ORDER BY country_code NULLS LAST, region_name NULLS LAST, city NULLS LAST) AS place
    FROM ip_lookups WHERE status = 'success' AND ip <> '')
  WHERE place = 1
), log AS (
  SELECT "timestamp" AS ts, coalesce(blob1, '') AS api_key, nullif(regexp_extract(index1, '^(anon_[0-9]+)_', 1), '') AS bucket,
    coalesce(blob2, '') AS ip, CASE WHEN CAST(double2 AS VARCHAR) ILIKE '%nan' THEN NULL ELSE CAST(trunc(double2) AS INTEGER) END AS status_code,
    _sample_interval AS weight
  FROM request_log
)
SELECT l.*, a.country_code, a.region_name, a.city, a.fetched_at AS located_at
FROM log l ASOF LEFT JOIN answers a ON l.ip = a.ip AND l.ts >= a.fetched_at
