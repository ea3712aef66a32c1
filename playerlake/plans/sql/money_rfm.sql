-- Deposit and withdrawal RFM to a week after first deposit.
WITH ftd AS (SELECT user_id, real_money_date AS a, createdate FROM players WHERE real_money_date >= TIMESTAMP '2026-03-01' AND real_money_date < TIMESTAMP '2026-04-01'), j AS (SELECT ftd.user_id, ftd.a + INTERVAL 7 DAY AS e, l.trans_type, l.amount, l.trans_date
  FROM ftd LEFT JOIN ledger l ON l.user_id = ftd.user_id AND l.trans_date <= ftd.a + INTERVAL 7 DAY)
SELECT user_id, count(CASE WHEN lower(trans_type) LIKE '%eposit%' THEN 1 END) deposit_count,
  coalesce(sum(CASE WHEN lower(trans_type) LIKE '%eposit%' THEN amount END), 0) deposit_sum,
  count(CASE WHEN lower(trans_type) LIKE '%withdraw%' THEN 1 END) withdraw_count,
  coalesce(-sum(CASE WHEN lower(trans_type) LIKE '%withdraw%' THEN amount END), 0) withdraw_sum,
  CAST((epoch_us(max(e)) - epoch_us(max(CASE WHEN lower(trans_type) LIKE '%eposit%' THEN trans_date END))) // 86400000000 AS INTEGER) deposit_recency_days,
  coalesce(sum(CASE WHEN trans_type='WINNINGS' THEN amount END), 0) winnings,
  coalesce(sum(CASE WHEN trans_type='SIGNUP' AND amount <> 0 THEN -amount END), 0) fees,
  coalesce(sum(CASE WHEN trans_type='SIGNUP' AND amount <> 0 THEN -amount END), 0) - coalesce(sum(CASE WHEN trans_type='WINNINGS' THEN amount END), 0) net
FROM j GROUP BY user_id
