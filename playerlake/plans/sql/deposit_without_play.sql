-- First depositors of eleven days ago with no game since.
SELECT p.user_id, CAST(p.real_money_date AS DATE) ftd_date,
  coalesce((SELECT sum(amount) FROM ledger l WHERE l.user_id = p.user_id AND lower(trans_type) LIKE '%eposit%' AND CAST(trans_date AS DATE) = DATE '2026-06-19'), 0) deposits
FROM players p WHERE CAST(p.real_money_date AS DATE) = DATE '2026-06-19'
  AND NOT EXISTS (SELECT 1 FROM game_plays g WHERE g.user_id = p.user_id AND CAST(start_time AS DATE) BETWEEN DATE '2026-06-19' AND DATE '2026-06-29')
