-- First and last balances of veterans in the window.
WITH vet AS (
  SELECT g.user_id, min(start_time) first_play, max(start_time) last_play, count(DISTINCT CAST(start_time AS DATE)) days_played,
    date_diff('day', CAST(max(p.createdate) AS DATE), CAST(min(start_time) AS DATE)) AS age_days
  FROM game_plays g JOIN players p USING (user_id)
  WHERE start_time >= TIMESTAMP '2026-05-01' AND start_time < TIMESTAMP '2026-05-31'
  GROUP BY g.user_id HAVING date_diff('day', CAST(max(p.createdate) AS DATE), CAST(min(start_time) AS DATE)) >= 30), l AS (SELECT * FROM ledger WHERE trans_date >= TIMESTAMP '2026-05-01' AND trans_date < TIMESTAMP '2026-05-31')
SELECT vet.user_id, arg_min_null(l.balance, (l.trans_date, l.int_trans_id)) first_balance, arg_max_null(l.balance, (l.trans_date, l.int_trans_id)) last_balance,
  arg_min_null(l.play_money, (l.trans_date, l.int_trans_id)) first_play_money, arg_max_null(l.play_money, (l.trans_date, l.int_trans_id)) last_play_money
FROM vet LEFT JOIN l USING (user_id) GROUP BY vet.user_id
