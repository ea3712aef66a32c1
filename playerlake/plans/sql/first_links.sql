-- First account per device and first device per account.
WITH e AS (SELECT idfv, trim(user_id) AS u, event_time FROM client_events
           WHERE idfv IS NOT NULL AND regexp_full_match(trim(user_id), '[0-9]+'))
SELECT 'device_user' AS link_kind, idfv AS subject, arg_min_null(u, (event_time, u)) AS linked, min(event_time) AS first_seen FROM e GROUP BY idfv
UNION ALL
SELECT 'user_device', u, arg_min_null(idfv, (event_time, idfv)), min(event_time) FROM e GROUP BY u
