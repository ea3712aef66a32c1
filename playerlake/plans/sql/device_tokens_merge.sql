-- Distinct valid device-token rows.
WITH c AS (SELECT *, regexp_extract(file_path, '([^/]+)/[^/]+$', 1) table_name, list_transform(string_split(line, '~'), lambda x: nullif(x, '')) f FROM import_lines)
SELECT DISTINCT CAST(f[1] AS BIGINT) user_id, f[2] idfv, f[3] token, f[4] platform, CAST(f[5] AS TIMESTAMP) registered_at
FROM c WHERE table_name = 'device_tokens' AND len(f) = 5 AND coalesce(regexp_full_match(f[1], '-?[0-9]+') AND try_cast(f[1] AS BIGINT) IS NOT NULL, false)
    AND coalesce(regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_cast(f[5] AS TIMESTAMP) IS NOT NULL, false)
