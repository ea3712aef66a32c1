-- Daily per-account ledger split by platform.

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
), r AS (
  SELECT *, CASE WHEN trans_type='SIGNUP' AND amount <> 0 THEN -amount ELSE 0 END AS cef FROM lp
  WHERE trans_type IN ('SIGNUP','WINNINGS') OR lower(trans_type) LIKE '%eposit%' OR lower(trans_type) LIKE '%withdraw%'
), g AS (
  SELECT user_id, CAST(trans_date AS DATE) AS event_day,
    sum(CASE WHEN platform='desktop' THEN cef END) AS cef_desktop,
    sum(CASE WHEN platform='moweb' THEN cef END) AS cef_moweb,
    sum(CASE WHEN platform='app' THEN cef END) AS cef_app,
    sum(cef) AS cef_all,
    count(CASE WHEN trans_type='SIGNUP' AND amount <> 0 THEN 1 END) AS cgp,
    count(CASE WHEN trans_type='SIGNUP' AND play_money_amount <> 0 THEN 1 END) AS fgp,
    -coalesce(sum(CASE WHEN trans_type='SIGNUP' THEN play_money_amount END), 0) AS pef,
    coalesce(sum(CASE WHEN trans_type='WINNINGS' THEN amount END), 0) AS winnings,
    coalesce(sum(CASE WHEN lower(trans_type) LIKE '%eposit%' THEN amount END), 0) AS deposits,
    -coalesce(sum(CASE WHEN lower(trans_type) LIKE '%withdraw%' THEN amount END), 0) AS withdrawals
  FROM r GROUP BY 1,2)
SELECT user_id, event_day, cef_desktop, cef_moweb, cef_app, cef_all, cgp, fgp, pef, winnings, deposits, withdrawals,
  CASE WHEN cef_all <> 0 THEN round(CAST(cef_desktop AS DOUBLE) - CAST(winnings AS DOUBLE)*CAST(cef_desktop AS DOUBLE)/CAST(cef_all AS DOUBLE), 2) END AS nar_desktop,
  CASE WHEN cef_all <> 0 THEN round(CAST(cef_moweb AS DOUBLE) - CAST(winnings AS DOUBLE)*CAST(cef_moweb AS DOUBLE)/CAST(cef_all AS DOUBLE), 2) END AS nar_moweb,
  CASE WHEN cef_all <> 0 THEN round(CAST(cef_app AS DOUBLE) - CAST(winnings AS DOUBLE)*CAST(cef_app AS DOUBLE)/CAST(cef_all AS DOUBLE), 2) END AS nar_app,
  round(CAST(cef_all AS DOUBLE) - CAST(winnings AS DOUBLE), 2) AS nar_all
FROM g
