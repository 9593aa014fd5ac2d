-- The whole registry, newest first.
SELECT id, api_key, email, name, organization, is_academic, max_per_second, max_per_day, premium_domain, created_at, expires_at, credit_card_on_file
FROM api_keys_archive ORDER BY created_at DESC NULLS LAST, id ASC
