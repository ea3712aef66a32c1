-- Today's active devices against yesterday and the prior week.
WITH dau AS (SELECT event_day, count(DISTINCT idfv) n FROM client_events WHERE idfv IS NOT NULL GROUP BY 1),
v AS (SELECT coalesce((SELECT n FROM dau WHERE event_day = DATE '2026-06-30'), 0) AS today,
             coalesce((SELECT n FROM dau WHERE event_day = DATE '2026-06-29'), 0) AS yday,
             coalesce((SELECT sum(n) FROM dau WHERE event_day BETWEEN DATE '2026-06-23' AND DATE '2026-06-29'), 0) / 7.0 AS wk)
SELECT 'vs_yesterday' check_name, 'client_events' grp, today observed, 0.9 * yday expected, today >= 0.9 * yday passed FROM v
UNION ALL SELECT 'vs_7day', 'client_events', today, 0.5 * wk, today >= 0.5 * wk FROM v
