-- Addresses that send both anonymous and keyed requests, with the owner of the key that each uses most.
WITH sums AS (
  SELECT blob2 AS ip, coalesce(blob1, '') AS api_key, sum(_sample_interval) AS n
  FROM request_log WHERE blob2 <> '' GROUP BY ALL
), holders AS (
  SELECT ip, CAST(sum(n) FILTER (WHERE api_key = '') AS BIGINT) AS anonymous_request_count,
    CAST(sum(n) FILTER (WHERE api_key <> '') AS BIGINT) AS keyed_request_count,
    count(*) FILTER (WHERE api_key <> '') AS key_count,
    first(api_key ORDER BY n DESC, api_key) FILTER (WHERE api_key <> '') AS main_key
  FROM sums GROUP BY ip HAVING bool_or(api_key = '') AND bool_or(api_key <> '')
), owners AS (
  SELECT api_key, nullif(name, '') AS name, nullif(email, '') AS email, nullif(organization, '') AS organization
  FROM api_keys_archive QUALIFY row_number() OVER (PARTITION BY api_key ORDER BY id DESC) = 1
)
SELECT h.*, name, email, organization FROM holders h LEFT JOIN owners o ON o.api_key = h.main_key
