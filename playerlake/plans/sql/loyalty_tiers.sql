-- Monthly loyalty points and next month's tier.
WITH m AS (SELECT user_id, CAST(date_trunc('month', trans_date) AS DATE) AS points_month,
                  100 * (count(*) + sum(-amount)) AS points
           FROM ledger WHERE trans_type='SIGNUP' AND amount <> 0 GROUP BY 1,2)
SELECT user_id, points_month, CAST(points_month + INTERVAL 1 MONTH AS DATE) AS tier_month, points,
       CASE WHEN points >= 500000 THEN 'Platinum' WHEN points >= 250000 THEN 'Gold'
            WHEN points >= 100000 THEN 'Silver' ELSE 'Member' END AS tier
FROM m
