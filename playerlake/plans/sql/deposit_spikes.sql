-- Accounts whose deposits yesterday jumped far above their recent level.
WITH d AS (SELECT user_id, CAST(trans_date AS DATE) dday, sum(amount) amt FROM ledger WHERE lower(trans_type) LIKE '%eposi%' GROUP BY 1,2),
u AS (SELECT user_id, avg(CASE WHEN dday IN (DATE '2026-06-27', DATE '2026-06-28') THEN amt END) baseline,
  coalesce(sum(CASE WHEN dday = DATE '2026-06-29' THEN amt END), 0) yday, sum(amt) lifetime_deposits FROM d GROUP BY 1)
SELECT u.user_id, CAST(baseline AS DECIMAL(18,2)) baseline, yday, lifetime_deposits, p.real_money_date
FROM u JOIN players p USING (user_id)
WHERE baseline IS NOT NULL AND date_diff('day', CAST(p.createdate AS DATE), DATE '2026-06-30') > 30
  AND yday > baseline + 500 AND yday > 2 * baseline
  AND (p.real_money_date > CAST(DATE '2026-06-30' - 180 AS TIMESTAMP) OR (p.real_money_date < CAST(DATE '2026-06-30' - 180 AS TIMESTAMP) AND lifetime_deposits <= 15000))
