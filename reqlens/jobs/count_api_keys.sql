-- Registry row count.
SELECT CAST(count(*) AS BIGINT) AS key_count FROM api_keys_archive
