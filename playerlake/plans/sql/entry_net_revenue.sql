-- Net revenue of recent app entries into closed tournaments.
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
),
closed AS (SELECT tournament_id FROM tournaments WHERE reg_close IS NOT NULL AND reg_close <= TIMESTAMP '2026-07-01 00:00:00'),
tot AS (SELECT product_id, coalesce(sum(CASE WHEN trans_type='WINNINGS' THEN amount END), 0) win,
  count(DISTINCT CASE WHEN trans_type='SIGNUP' AND amount <> 0 THEN int_trans_id END) entries
  FROM ledger WHERE product_id IN (SELECT tournament_id FROM closed) GROUP BY 1)
SELECT lp.int_trans_id, lp.product_id tournament_id, lp.user_id, -lp.amount cef, CAST(tot.win AS DOUBLE) / tot.entries winnings_share,
  CAST(-lp.amount AS DOUBLE) - CAST(tot.win AS DOUBLE) / tot.entries nar
FROM lp JOIN tot ON tot.product_id = lp.product_id
WHERE lp.trans_type='SIGNUP' AND lp.amount <> 0 AND lp.platform = 'app'
  AND lp.trans_date >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 30 DAY AND lp.trans_date < TIMESTAMP '2026-07-01 00:00:00'
