-- Each date's rows and requests in the log, and its rows that fail a check.
SELECT CAST("timestamp" AS DATE) AS event_date,
  count(*) AS row_count,
  CAST(sum(_sample_interval) AS BIGINT) AS request_count,
  CAST(sum(_sample_interval) AS BIGINT) AS rollup_request_count,
  count(*) FILTER (WHERE
    coalesce(blob1, '') = '' AND NOT coalesce(regexp_full_match(index1, 'anon_[0-9]+_[0-9]+'), FALSE)
    OR double2 IS NULL OR CAST(double2 AS VARCHAR) ILIKE '%nan' OR double2 <> floor(double2) OR double2 < 100 OR double2 > 599
    OR double1 IS NULL OR CAST(double1 AS VARCHAR) ILIKE '%nan' OR double1 < 0
    OR _sample_interval IS NULL OR _sample_interval < 1) AS quarantined_rows
FROM request_log
GROUP BY 1
