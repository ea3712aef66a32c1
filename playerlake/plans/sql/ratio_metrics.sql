-- Seven-day fees per active account against the prior seven days.
WITH spine AS (SELECT CAST(x AS DATE) d FROM range(DATE '2026-01-01' - 14, DATE '2026-07-01', INTERVAL 1 DAY) t(x)),
f AS (SELECT CAST(trans_date AS DATE) d, -amount v FROM ledger WHERE trans_type='SIGNUP' AND amount <> 0),
l AS (SELECT DISTINCT user_id, CAST(activity_date AS DATE) d FROM logins),
w AS (SELECT spine.d, coalesce((SELECT sum(v) FROM f WHERE f.d BETWEEN spine.d - 6 AND spine.d), 0) fees_7d,
  (SELECT count(DISTINCT user_id) FROM l WHERE l.d BETWEEN spine.d - 6 AND spine.d) active_7d FROM spine),
a AS (SELECT d, fees_7d, active_7d, CASE WHEN active_7d = 0 THEN 0 ELSE CAST(fees_7d AS DOUBLE) / active_7d END arpu FROM w)
SELECT a.d event_day, a.fees_7d, a.active_7d, a.arpu arpu_7d, coalesce(p.arpu, 0) prior_arpu,
  CASE WHEN coalesce(p.arpu, 0) = 0 THEN 0 ELSE a.arpu / p.arpu - 1 END change
FROM a LEFT JOIN a p ON p.d = a.d - 7 WHERE a.d BETWEEN DATE '2026-01-14' AND DATE '2026-06-30'
