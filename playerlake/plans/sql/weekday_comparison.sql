-- Daily fees against the mean of the prior four same weekdays.
WITH fees AS (SELECT CAST(trans_date AS DATE) d, sum(-amount) v FROM ledger WHERE trans_type='SIGNUP' AND amount <> 0 GROUP BY 1), days AS (SELECT CAST(x AS DATE) d FROM range(DATE '2026-01-29', DATE '2026-07-01', INTERVAL 1 DAY) t(x)),
j AS (SELECT days.d, coalesce(f0.v, 0) v, (coalesce(f1.v,0) + coalesce(f2.v,0) + coalesce(f3.v,0) + coalesce(f4.v,0)) / 4.0 base
  FROM days LEFT JOIN fees f0 ON f0.d = days.d LEFT JOIN fees f1 ON f1.d = days.d - 7 LEFT JOIN fees f2 ON f2.d = days.d - 14
  LEFT JOIN fees f3 ON f3.d = days.d - 21 LEFT JOIN fees f4 ON f4.d = days.d - 28)
SELECT d event_day, v day_value, CAST(base AS DOUBLE) base, CASE WHEN base = 0 THEN 0 ELSE (CAST(v AS DOUBLE) - base) / base END change FROM j
