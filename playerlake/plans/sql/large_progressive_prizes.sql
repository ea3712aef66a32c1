-- Progressive tournaments closed in the prior two days with a large prize.
WITH f AS (SELECT product_id, sum(amount + play_money_amount) tef FROM ledger WHERE trans_type='SIGNUP' GROUP BY 1)
SELECT t.tournament_id, ttemplate_id, name, reg_close, prize_percent, -CAST(f.tef AS DOUBLE) * prize_percent / 100 prize
FROM tournaments t JOIN f ON f.product_id = t.tournament_id
WHERE type = 5 AND CAST(reg_close AS DATE) IN (DATE '2026-06-28', DATE '2026-06-29') AND -CAST(f.tef AS DOUBLE) * prize_percent / 100 >= 1000
