SELECT p.user_id, CAST(p.real_money_date AS DATE) AS ftd_date,
       MAX(CASE WHEN CAST(l.trans_date AS DATE) - CAST(p.real_money_date AS DATE) BETWEEN 1 AND 29 THEN 1 ELSE 0 END) AS retained_1_30,
       MAX(CASE WHEN CAST(l.trans_date AS DATE) - CAST(p.real_money_date AS DATE) BETWEEN 7 AND 29 THEN 1 ELSE 0 END) AS retained_7_30,
       COALESCE(SUM(CASE WHEN CAST(l.trans_date AS DATE) - CAST(p.real_money_date AS DATE) BETWEEN 0 AND 29 THEN -l.amount END), 0) AS revenue_30
FROM players p LEFT JOIN ledger l ON l.user_id = p.user_id AND l.trans_type = 'SIGNUP'
WHERE p.real_money_date >= TIMESTAMP '2026-01-01' AND p.real_money_date < TIMESTAMP '2026-06-01'
GROUP BY ALL
