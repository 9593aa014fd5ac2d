-- One registry row per exact key, the highest id winning.
SELECT api_key, id, email, name, organization, is_academic, max_per_second, max_per_day, premium_domain,
  created_at, expires_at, credit_card_on_file
FROM (SELECT *, row_number() OVER (PARTITION BY api_key ORDER BY id DESC) AS rn FROM api_keys_archive)
WHERE rn = 1
