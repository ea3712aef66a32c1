-- Landed lines that fail their table's layout.
WITH c AS (SELECT *, regexp_extract(file_path, '([^/]+)/[^/]+$', 1) table_name, list_transform(string_split(line, '~'), lambda x: nullif(x, '')) f FROM import_lines)
SELECT file_path, table_name, line_no, line FROM c WHERE NOT (CASE WHEN table_name = 'wallet_events' THEN len(f) = 8 AND coalesce(regexp_full_match(f[1], '-?[0-9]+') AND try_cast(f[1] AS BIGINT) IS NOT NULL, false)
    AND coalesce(regexp_full_match(f[2], '-?[0-9]+') AND try_cast(f[2] AS BIGINT) IS NOT NULL, false)
    AND coalesce(regexp_full_match(f[4], '-?[0-9]+(\.[0-9]+)?'), false)
    AND coalesce(regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_cast(f[6] AS TIMESTAMP) IS NOT NULL, false)
    AND coalesce(regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_cast(f[7] AS TIMESTAMP) IS NOT NULL, false)
  WHEN table_name = 'device_tokens' THEN len(f) = 5 AND coalesce(regexp_full_match(f[1], '-?[0-9]+') AND try_cast(f[1] AS BIGINT) IS NOT NULL, false)
    AND coalesce(regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_cast(f[5] AS TIMESTAMP) IS NOT NULL, false) ELSE false END)
