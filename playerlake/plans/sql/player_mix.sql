-- Daily active accounts, players, cash players and depositor mixes.
WITH days AS (SELECT CAST(d AS DATE) AS event_day FROM range(DATE '2026-01-01', DATE '2026-07-01', INTERVAL 1 DAY) t(d)),
f AS (
  SELECT user_id, CAST(activity_date AS DATE) AS day, 1 AS login, 0 AS played, 0 AS cash, 0 AS dep, 0 AS bonus FROM logins
  UNION ALL SELECT user_id, CAST(start_time AS DATE), 0, 1, 0, 0, 0 FROM game_plays
  UNION ALL SELECT user_id, CAST(trans_date AS DATE), 0, 0,
     CASE WHEN trans_type='SIGNUP' AND amount <> 0 THEN 1 ELSE 0 END,
     CASE WHEN lower(trans_type) LIKE '%eposit%' THEN 1 ELSE 0 END,
     CASE WHEN trans_type='BNSBCKS-CR' THEN 1 ELSE 0 END FROM ledger
), u AS (SELECT user_id, day, max(login) l, max(played) p, max(cash) c, max(dep) d, max(bonus) b FROM f GROUP BY 1,2),
g AS (SELECT day, count(CASE WHEN l=1 THEN 1 END) dau, count(CASE WHEN p=1 THEN 1 END) players,
  count(CASE WHEN c=1 THEN 1 END) cash_players, count(CASE WHEN d=1 AND p=1 AND c=0 THEN 1 END) free_only_depositors,
  count(CASE WHEN p=1 AND c=0 AND d=0 THEN 1 END) practice_only, count(CASE WHEN b=1 THEN 1 END) bonus_recipients
  FROM u GROUP BY 1)
SELECT days.event_day, coalesce(dau,0) dau, coalesce(players,0) players, coalesce(cash_players,0) cash_players,
  coalesce(free_only_depositors,0) free_only_depositors, coalesce(practice_only,0) practice_only, coalesce(bonus_recipients,0) bonus_recipients
FROM days LEFT JOIN g ON g.day = days.event_day
