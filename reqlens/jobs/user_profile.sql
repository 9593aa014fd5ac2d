-- One-row identity of an API key, api_key 'ak17dbb1e0d2656dbfb43e4714db1ad4'.
WITH probe AS (SELECT 'ak17dbb1e0d2656dbfb43e4714db1ad4' AS api_key),
found AS (
  SELECT api_key, name, email FROM (
    SELECT *, row_number() OVER (PARTITION BY api_key ORDER BY id DESC) AS rn
    FROM api_keys_archive WHERE api_key = 'ak17dbb1e0d2656dbfb43e4714db1ad4') WHERE rn = 1
)
SELECT p.api_key,
  CASE WHEN f.api_key IS NULL THEN 'Unknown User' ELSE coalesce(NULLIF(f.name, ''), 'Unknown') END AS display_name,
  coalesce(NULLIF(f.email, ''), p.api_key) AS contact
FROM probe p LEFT JOIN found f USING (api_key)
