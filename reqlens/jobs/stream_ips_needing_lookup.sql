-- The first time an anonymous address is seen without a fresh answer, and the next one an hour or more after each lookup.
WITH RECURSIVE seen AS (
  SELECT DISTINCT blob2 AS ip, "timestamp" AS ts FROM request_log r
  WHERE coalesce(blob1, '') = '' AND blob2 <> '' AND NOT EXISTS (
    FROM ip_lookups l WHERE l.ip = r.blob2 AND l.fetched_at <= r."timestamp" AND l.fetched_at > r."timestamp" - INTERVAL 1 HOUR)
), due AS (
  SELECT ip, min(ts) AS requested_at FROM seen GROUP BY ip
  UNION ALL
  SELECT due.ip, min(seen.ts) FROM due JOIN seen ON seen.ip = due.ip AND seen.ts >= due.requested_at + INTERVAL 1 HOUR
  GROUP BY due.ip, due.requested_at
)
SELECT ip, requested_at FROM due
