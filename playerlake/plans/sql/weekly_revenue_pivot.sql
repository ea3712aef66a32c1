-- Fees per game type on the report day and the same weekday 1-4 weeks back.
WITH f AS (SELECT t.gametype_id, CAST(l.trans_date AS DATE) d, sum(-l.amount) v FROM ledger l JOIN tournaments t ON t.tournament_id = l.product_id
  WHERE l.trans_type='SIGNUP' AND l.amount <> 0 GROUP BY 1,2)
SELECT g.gametype_id,
  coalesce((SELECT v FROM f WHERE f.gametype_id = g.gametype_id AND d = DATE '2026-06-30' - 0), 0) fees_w0,
  coalesce((SELECT v FROM f WHERE f.gametype_id = g.gametype_id AND d = DATE '2026-06-30' - 7), 0) fees_w1,
  coalesce((SELECT v FROM f WHERE f.gametype_id = g.gametype_id AND d = DATE '2026-06-30' - 14), 0) fees_w2,
  coalesce((SELECT v FROM f WHERE f.gametype_id = g.gametype_id AND d = DATE '2026-06-30' - 21), 0) fees_w3,
  coalesce((SELECT v FROM f WHERE f.gametype_id = g.gametype_id AND d = DATE '2026-06-30' - 28), 0) fees_w4
FROM (SELECT DISTINCT gametype_id FROM tournaments) g
