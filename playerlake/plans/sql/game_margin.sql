-- Site margin per day and game type.
SELECT CAST(l.trans_date AS DATE) AS event_day, t.gametype_id,
  coalesce(sum(CASE WHEN l.trans_type='SIGNUP' AND l.amount <> 0 THEN -l.amount END), 0) AS fees,
  coalesce(sum(CASE WHEN l.trans_type='WINNINGS' THEN l.amount END), 0) AS winnings,
  CASE WHEN coalesce(sum(CASE WHEN l.trans_type='SIGNUP' AND l.amount <> 0 THEN -l.amount END), 0) = 0 THEN NULL
       ELSE CAST(coalesce(sum(CASE WHEN l.trans_type='SIGNUP' AND l.amount <> 0 THEN -l.amount END), 0) - coalesce(sum(CASE WHEN l.trans_type='WINNINGS' THEN l.amount END), 0) AS DOUBLE)
            / CAST(coalesce(sum(CASE WHEN l.trans_type='SIGNUP' AND l.amount <> 0 THEN -l.amount END), 0) AS DOUBLE) END AS margin
FROM ledger l JOIN tournaments t ON t.tournament_id = l.product_id
WHERE (l.trans_type='SIGNUP' AND l.amount <> 0) OR l.trans_type='WINNINGS'
GROUP BY 1,2
