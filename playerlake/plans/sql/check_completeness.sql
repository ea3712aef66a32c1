-- Every local hour of each day has app events.
WITH days AS (SELECT CAST(d AS DATE) AS dday FROM range(DATE '2026-03-01', DATE '2026-03-15', INTERVAL 1 DAY) t(d)),
o AS (SELECT CAST(event_time AS DATE) dday, count(DISTINCT hour(event_time)) n FROM client_events GROUP BY 1)
SELECT 'hourly_completeness' check_name, strftime(days.dday, '%Y-%m-%d') grp, coalesce(o.n, 0) observed,
  CASE WHEN days.dday = DATE '2026-03-08' THEN 23 ELSE 24 END expected,
  coalesce(o.n, 0) >= CASE WHEN days.dday = DATE '2026-03-08' THEN 23 ELSE 24 END passed
FROM days LEFT JOIN o USING (dday)
