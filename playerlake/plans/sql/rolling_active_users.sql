-- Distinct active devices per day and over the trailing 30 days.
WITH days AS (SELECT CAST(d AS DATE) AS event_day FROM range(DATE '2026-01-01', DATE '2026-07-01', INTERVAL 1 DAY) t(d)),
dd AS (SELECT DISTINCT idfv, event_day FROM client_events WHERE idfv IS NOT NULL)
SELECT days.event_day,
  (SELECT count(DISTINCT idfv) FROM dd WHERE dd.event_day = days.event_day) AS active_1d,
  (SELECT count(DISTINCT idfv) FROM dd WHERE dd.event_day BETWEEN days.event_day - 29 AND days.event_day) AS active_30d
FROM days
