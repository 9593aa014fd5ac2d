-- Each date's rows in the log and the quarantine, none once it is three days older than the latest, and all its requests.
WITH log AS (
  SELECT CAST("timestamp" AS DATE) AS event_date, _sample_interval AS w,
    coalesce(blob1, '') = '' AND NOT coalesce(regexp_full_match(index1, 'anon_[0-9]+_[0-9]+'), FALSE)
      OR double2 IS NULL OR CAST(double2 AS VARCHAR) ILIKE '%nan' OR double2 <> floor(double2) OR double2 < 100 OR double2 > 599
      OR double1 IS NULL OR CAST(double1 AS VARCHAR) ILIKE '%nan' OR double1 < 0
      OR _sample_interval IS NULL OR _sample_interval < 1 AS bad
  FROM request_log
), dates AS (
  SELECT event_date, event_date <= (SELECT max(event_date) FROM log) - 3 AS expired, count(*) AS n,
    count(*) FILTER (WHERE bad) AS n_bad, CAST(sum(w) AS BIGINT) AS rollup_request_count
  FROM log GROUP BY event_date
)
SELECT event_date, expired, CASE WHEN expired THEN 0 ELSE n END AS row_count,
  CASE WHEN expired THEN 0 ELSE n_bad END AS quarantined_rows, rollup_request_count
FROM dates
