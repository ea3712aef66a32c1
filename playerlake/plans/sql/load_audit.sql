-- Accepted and rejected lines per landed file.
WITH c AS (SELECT file_path, regexp_extract(file_path, '([^/]+)/[^/]+$', 1) table_name, string_split(line, '~') f FROM import_lines),
v AS (SELECT file_path, table_name, CASE
  WHEN table_name = 'wallet_events' THEN len(f) = 8 AND coalesce(regexp_full_match(f[1], '-?[0-9]+') AND try_cast(f[1] AS BIGINT) IS NOT NULL, false)
    AND coalesce(regexp_full_match(f[2], '-?[0-9]+') AND try_cast(f[2] AS BIGINT) IS NOT NULL, false)
    AND coalesce(regexp_full_match(f[4], '-?[0-9]+(\.[0-9]+)?'), false)
    AND coalesce(regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_cast(f[6] AS TIMESTAMP) IS NOT NULL, false)
    AND coalesce(regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_cast(f[7] AS TIMESTAMP) IS NOT NULL, false)
  WHEN table_name = 'device_tokens' THEN len(f) = 5 AND coalesce(regexp_full_match(f[1], '-?[0-9]+') AND try_cast(f[1] AS BIGINT) IS NOT NULL, false)
    AND coalesce(regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_cast(f[5] AS TIMESTAMP) IS NOT NULL, false)
  ELSE false END ok FROM c)
SELECT file_path, table_name, count(CASE WHEN ok THEN 1 END) accepted, count(CASE WHEN NOT ok THEN 1 END) rejected,
  200.0 * count(CASE WHEN NOT ok THEN 1 END) / (2.0 * count(CASE WHEN ok THEN 1 END) + count(CASE WHEN NOT ok THEN 1 END)) reject_score,
  count(CASE WHEN NOT ok THEN 1 END) = 0 OR 1 > 200.0 * count(CASE WHEN NOT ok THEN 1 END) / (2.0 * count(CASE WHEN ok THEN 1 END) + count(CASE WHEN NOT ok THEN 1 END)) passed
FROM v GROUP BY 1,2
