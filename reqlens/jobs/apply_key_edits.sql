-- The registry after applying valid edits in arrival order.
WITH valid_json AS (
  SELECT edit_id, received_at, body, CASE WHEN json_valid(body) THEN body END AS j FROM key_edits
),
parsed AS (
  SELECT edit_id, received_at, body,
    coalesce(json_type(j) = 'OBJECT', FALSE) AS is_object,
    json_type(j, '$.id') AS id_type,
    TRY_CAST(json_extract(j, '$.id') AS BIGINT) AS id,
    coalesce(json_exists(j, '$.name'), FALSE) AS has_name,
    json_type(j, '$.name') AS name_type,
    json_extract_string(j, '$.name') AS name,
    coalesce(json_exists(j, '$.max_per_second'), FALSE) AS has_mps,
    json_type(j, '$.max_per_second') AS mps_type,
    TRY_CAST(json_extract(j, '$.max_per_second') AS BIGINT) AS mps
  FROM valid_json
),
checked AS (
  SELECT *,
    CASE
      WHEN NOT coalesce(is_object, FALSE) THEN 'invalid_json'
      WHEN id_type NOT IN ('BIGINT', 'UBIGINT') OR coalesce(id, 0) = 0 THEN 'missing_id'
      WHEN NOT (has_name OR has_mps) THEN 'no_fields'
      WHEN (has_name AND name_type NOT IN ('VARCHAR', 'NULL'))
        OR (has_mps AND NOT (mps_type = 'NULL' OR (mps_type IN ('BIGINT', 'UBIGINT')
                                                  AND mps BETWEEN -2147483648 AND 2147483647)))
        THEN 'bad_value'
    END AS reason
  FROM parsed
),
valid AS (SELECT * FROM checked WHERE reason IS NULL),
last_name AS (
  SELECT id, name FROM (
    SELECT id, name, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, edit_id DESC) AS rn
    FROM valid WHERE has_name) WHERE rn = 1
),
last_mps AS (
  SELECT id, CAST(mps AS INTEGER) AS mps FROM (
    SELECT id, mps, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, edit_id DESC) AS rn
    FROM valid WHERE has_mps) WHERE rn = 1
)
SELECT r.id, r.api_key, r.email,
  CASE WHEN n.id IS NOT NULL THEN n.name ELSE r.name END AS name,
  r.organization, r.is_academic,
  CASE WHEN m.id IS NOT NULL THEN m.mps ELSE r.max_per_second END AS max_per_second,
  r.max_per_day, r.premium_domain, r.created_at, r.expires_at, r.credit_card_on_file
FROM api_keys_archive r LEFT JOIN last_name n ON n.id = r.id LEFT JOIN last_mps m ON m.id = r.id
