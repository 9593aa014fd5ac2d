-- Traffic, success rate and exact weighted latency percentiles per endpoint.
WITH log AS (
  SELECT regexp_extract(coalesce(blob3, ''), '^/*([^/?#]*)', 1) AS endpoint, _sample_interval AS w,
    CASE WHEN CAST(double1 AS VARCHAR) ILIKE '%nan' THEN NULL ELSE double1 END AS ms,
    CASE WHEN CAST(double2 AS VARCHAR) ILIKE '%nan' THEN NULL ELSE trunc(double2) END AS status
  FROM request_log
), running AS (
  SELECT endpoint, ms, sum(w) OVER (PARTITION BY endpoint ORDER BY ms) AS reached, sum(w) OVER (PARTITION BY endpoint) AS total
  FROM log WHERE w > 0 AND ms IS NOT NULL
), percentiles AS (
  SELECT endpoint, min(ms) FILTER (WHERE reached * 100 >= total * 50) AS p50_ms,
    min(ms) FILTER (WHERE reached * 100 >= total * 95) AS p95_ms,
    min(ms) FILTER (WHERE reached * 100 >= total * 99) AS p99_ms
  FROM running GROUP BY endpoint
), totals AS (
  SELECT endpoint, CAST(sum(w) AS BIGINT) AS request_count,
    CAST(coalesce(sum(w) FILTER (WHERE status BETWEEN 200 AND 299), 0) AS DOUBLE) AS ok
  FROM log GROUP BY endpoint
)
SELECT endpoint, request_count, floor(ok / nullif(request_count, 0) * 10000.0 + 0.5) / 100.0 AS success_rate,
  p50_ms, p95_ms, p99_ms
FROM totals LEFT JOIN percentiles USING (endpoint)
