-- Runs of adjoining 5-minute intervals in which fewer than 80 percent of an endpoint's requests succeeded.
WITH log AS (
  SELECT regexp_extract(coalesce(blob3, ''), '^/*([^/?#]*)', 1) AS endpoint,
    time_bucket(INTERVAL 5 MINUTE, "timestamp") AS slot, coalesce(blob1, '') AS api_key, _sample_interval AS w,
    CASE WHEN CAST(double2 AS VARCHAR) ILIKE '%nan' THEN FALSE ELSE coalesce(trunc(double2) BETWEEN 200 AND 299, FALSE) END AS ok
  FROM (FROM request_log UNION ALL FROM web_request_log)
), failing AS (
  SELECT endpoint, slot FROM log GROUP BY endpoint, slot
  HAVING floor(CAST(coalesce(sum(w) FILTER (WHERE ok), 0) AS DOUBLE) / nullif(sum(w), 0) * 10000.0 + 0.5) / 100.0 < 80
), numbered AS (
  SELECT endpoint, slot, slot - INTERVAL 5 MINUTE * row_number() OVER (PARTITION BY endpoint ORDER BY slot) AS run FROM failing
), episodes AS (
  SELECT endpoint, slot, min(slot) OVER (PARTITION BY endpoint, run) AS started_at FROM numbered
)
SELECT endpoint, started_at, max(slot) + INTERVAL 5 MINUTE AS ended_at, CAST(sum(w) AS BIGINT) AS request_count,
  CAST(coalesce(sum(w) FILTER (WHERE NOT ok), 0) AS BIGINT) AS failed_request_count,
  count(DISTINCT nullif(api_key, '')) FILTER (WHERE NOT ok) AS key_count
FROM log JOIN episodes USING (endpoint, slot)
GROUP BY endpoint, started_at
