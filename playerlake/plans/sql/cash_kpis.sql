-- Daily cash KPIs in total and by platform.

WITH lp AS (
  SELECT l.*, coalesce(t.game_name, nullif(regexp_extract(l.description, 'Ladder Joining Fee: (.*?) Ladder', 1), '')) AS game,
         t.gametype_id,
         CASE WHEN c.device IS NULL THEN 'desktop'
              WHEN c.platform = 'skill-app' THEN 'app'
              WHEN c.platform = 'skill-lite' THEN NULL
              WHEN coalesce(t.game_name, nullif(regexp_extract(l.description, 'Ladder Joining Fee: (.*?) Ladder', 1), ''))
                   IN ('Tile Drift','Gem Cascade','Mahjong Meadow','Pinball Vale','Solitaire Cove','Letter Storm','Crystal Path','Pirate Pairs','Jewel Atlas')
                THEN 'desktop'
              ELSE 'moweb' END AS platform
  FROM ledger l LEFT JOIN tournaments t ON t.tournament_id = l.product_id
  LEFT JOIN client_apps c ON c.client_id = l.client_id
), rows AS (
  SELECT CAST(trans_date AS DATE) AS event_day, platform AS p, user_id, trans_type, amount FROM lp WHERE platform IS NOT NULL
  UNION ALL SELECT CAST(trans_date AS DATE), 'all', user_id, trans_type, amount FROM lp
), pu AS (
  SELECT event_day, p, user_id,
    sum(CASE WHEN trans_type='SIGNUP' AND amount <> 0 THEN -amount END) AS fees,
    sum(CASE WHEN trans_type='WINNINGS' THEN amount END) AS win,
    sum(CASE WHEN lower(trans_type) LIKE '%eposit%' THEN amount END) AS dep,
    sum(CASE WHEN lower(trans_type) LIKE '%withdraw%' THEN -amount END) AS wd,
    max(CASE WHEN lower(trans_type) LIKE '%eposit%' THEN 1 ELSE 0 END) AS is_dep
  FROM rows GROUP BY 1,2,3
), g AS (
  SELECT event_day, p AS platform, coalesce(sum(fees),0) AS fees, coalesce(sum(win),0) AS winnings,
    coalesce(sum(dep),0) AS deposits, coalesce(sum(wd),0) AS withdrawals,
    count(CASE WHEN is_dep=1 THEN 1 END) AS depositors, count(CASE WHEN dep >= 100 THEN 1 END) AS depositors_100
  FROM pu GROUP BY 1,2)
SELECT event_day, platform, fees, winnings, fees - winnings AS nar,
  CASE WHEN fees <> 0 THEN CAST(fees - winnings AS DOUBLE) / CAST(fees AS DOUBLE) END AS margin,
  deposits, withdrawals, depositors,
  CASE WHEN depositors > 0 THEN CAST(deposits AS DOUBLE) / depositors END AS deposit_per_depositor, depositors_100
FROM g
