-- Game-type days well under their weekday mean with a spike week behind.
WITH f AS (SELECT t.gametype_id g, CAST(l.trans_date AS DATE) d, sum(-l.amount) v FROM ledger l JOIN tournaments t ON t.tournament_id = l.product_id
  WHERE l.trans_type='SIGNUP' AND l.amount <> 0 GROUP BY 1,2),
grid AS (SELECT g, CAST(x AS DATE) d FROM (SELECT DISTINCT g FROM f), range(DATE '2026-01-29', DATE '2026-07-01', INTERVAL 1 DAY) t(x)),
j AS (SELECT grid.g, grid.d, coalesce(f0.v, 0) v, CAST(coalesce(f1.v, 0) AS DOUBLE) w1, CAST(coalesce(f2.v, 0) AS DOUBLE) w2,
  CAST(coalesce(f3.v, 0) AS DOUBLE) w3, CAST(coalesce(f4.v, 0) AS DOUBLE) w4 FROM grid
  LEFT JOIN f f0 ON f0.g = grid.g AND f0.d = grid.d LEFT JOIN f f1 ON f1.g = grid.g AND f1.d = grid.d - 7
  LEFT JOIN f f2 ON f2.g = grid.g AND f2.d = grid.d - 14 LEFT JOIN f f3 ON f3.g = grid.g AND f3.d = grid.d - 21
  LEFT JOIN f f4 ON f4.g = grid.g AND f4.d = grid.d - 28),
s AS (SELECT *, (w1 + w2 + w3 + w4) / 4 mean4, concat_ws(',',
  CASE WHEN w1 > 1.1 * (w2 + w3 + w4) / 3 THEN '1' END, CASE WHEN w2 > 1.1 * (w1 + w3 + w4) / 3 THEN '2' END,
  CASE WHEN w3 > 1.1 * (w1 + w2 + w4) / 3 THEN '3' END, CASE WHEN w4 > 1.1 * (w1 + w2 + w3) / 3 THEN '4' END) spike_weeks FROM j)
SELECT g gametype_id, d event_day, v day_value, mean4, spike_weeks FROM s
WHERE CAST(v AS DOUBLE) <= 0.95 * mean4 AND mean4 > 0 AND spike_weeks <> ''
