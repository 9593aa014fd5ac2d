-- Hourly keyed boards at every whole hour from 2025-06-02 00:00 to 2025-06-09 00:00 UTC, k 10.
-- Parameters: as_of 2025-06-08 12:00:00 UTC, period 'day' (86400 s, 1 hour grain){extra}.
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
hourly AS (
  SELECT to_timestamp(CAST(((epoch_us(ts) + 3599999999) // 3600000000) * 3600 AS DOUBLE)) AS as_of, api_key, sum(weight) AS n, sum(response_ms * weight) AS lat,
    sum(CASE WHEN status_code BETWEEN 200 AND 299 THEN weight ELSE 0 END) AS ok
  FROM requests
  WHERE api_key <> '' AND ts > TIMESTAMPTZ '2025-06-01 23:00:00+00' AND ts <= TIMESTAMPTZ '2025-06-09 00:00:00+00'
  GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY as_of ORDER BY n DESC, api_key ASC) AS INTEGER) AS rank FROM hourly
)
SELECT as_of, rank, api_key, CAST(n AS BIGINT) AS request_count,
  floor((lat / NULLIF(n, 0)) * 100 + 0.5) / 100 AS avg_response_ms,
  floor((CAST(ok AS DOUBLE) / NULLIF(n, 0)) * 10000 + 0.5) / 100 AS success_rate
FROM ranked WHERE rank <= 10
