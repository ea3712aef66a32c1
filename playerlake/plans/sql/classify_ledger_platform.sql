-- Platform and game of every ledger row.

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
)
SELECT int_trans_id, game, platform FROM lp
