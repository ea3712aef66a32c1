-- Per first-deposit day: second deposits, net deposits, weekly retention.
WITH d AS (SELECT user_id, trans_date, row_number() OVER (PARTITION BY user_id ORDER BY trans_date, int_trans_id) rn
  FROM ledger WHERE lower(trans_type) LIKE '%eposit%'),
u AS (SELECT a.user_id, CAST(a.trans_date AS DATE) f, CAST(b.trans_date AS DATE) s FROM d a LEFT JOIN d b ON b.user_id = a.user_id AND b.rn = 2 WHERE a.rn = 1),
x AS (SELECT u.user_id, u.f, u.s, date_diff('day', u.f, CAST(l.trans_date AS DATE)) k,
  CASE WHEN lower(l.trans_type) LIKE '%eposit%' THEN l.amount WHEN lower(l.trans_type) LIKE '%withdraw%' THEN -abs(l.amount) ELSE 0 END net,
  CASE WHEN l.trans_type = 'SIGNUP' AND l.amount <> 0 THEN 1 ELSE 0 END cash
  FROM u LEFT JOIN ledger l ON l.user_id = u.user_id),
pu AS (SELECT user_id, f, s, sum(CASE WHEN k BETWEEN 0 AND 7 THEN net END) n7, sum(CASE WHEN k BETWEEN 0 AND 30 THEN net END) n30,
  max(CASE WHEN k > 7 AND k <= 14 AND cash = 1 THEN 1 ELSE 0 END) w2, max(CASE WHEN k > 14 AND k <= 21 AND cash = 1 THEN 1 ELSE 0 END) w3,
  max(CASE WHEN k > 21 AND k <= 28 AND cash = 1 THEN 1 ELSE 0 END) w4 FROM x GROUP BY 1,2,3)
SELECT f ftd_day, count(*) ftds,
  CASE WHEN f + 7 <= DATE '2026-06-30' THEN count(CASE WHEN date_diff('day', f, s) <= 7 THEN 1 END) END second_d7,
  CASE WHEN f + 30 <= DATE '2026-06-30' THEN count(CASE WHEN date_diff('day', f, s) <= 30 THEN 1 END) END second_d30,
  CASE WHEN f + 7 <= DATE '2026-06-30' THEN coalesce(sum(n7), 0) END net_d7,
  CASE WHEN f + 30 <= DATE '2026-06-30' THEN coalesce(sum(n30), 0) END net_d30,
  CASE WHEN f + 14 <= DATE '2026-06-30' THEN sum(w2) END retained_w2,
  CASE WHEN f + 21 <= DATE '2026-06-30' THEN sum(w3) END retained_w3,
  CASE WHEN f + 28 <= DATE '2026-06-30' THEN sum(w4) END retained_w4
FROM pu GROUP BY f
