-- Daily cash-game report per game type and platform.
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
m AS (SELECT CAST(l.trans_date AS DATE) d, t.gametype_id,
  coalesce(sum(CASE WHEN l.trans_type='SIGNUP' AND l.amount <> 0 THEN -l.amount END), 0) fees,
  coalesce(sum(CASE WHEN l.trans_type='WINNINGS' THEN l.amount END), 0) win
  FROM ledger l JOIN tournaments t ON t.tournament_id = l.product_id
  WHERE (l.trans_type='SIGNUP' AND l.amount <> 0) OR l.trans_type='WINNINGS' GROUP BY 1,2),
r AS (SELECT lp.*, CAST(lp.trans_date AS DATE) d, p.first_game_played_date FROM lp LEFT JOIN players p USING (user_id)
  WHERE ((trans_type='SIGNUP' AND amount <> 0) OR trans_type='WINNINGS') AND lp.gametype_id IS NOT NULL),
g AS (SELECT d, gametype_id, platform,
  coalesce(sum(CASE WHEN trans_type='SIGNUP' AND amount <> 0 THEN -amount END), 0) fees,
  coalesce(sum(CASE WHEN trans_type='WINNINGS' THEN amount END), 0) winnings,
  count(DISTINCT CASE WHEN trans_type='SIGNUP' AND amount <> 0 THEN user_id END) players,
  count(DISTINCT CASE WHEN trans_type='SIGNUP' AND amount <> 0 AND CAST(first_game_played_date AS DATE) = d THEN user_id END) new_players,
  count(DISTINCT CASE WHEN trans_type='SIGNUP' AND amount <> 0 THEN product_id END) tournaments FROM r GROUP BY 1,2,3)
SELECT g.d event_day, g.gametype_id, g.platform, g.fees, g.winnings,
  CAST(g.fees AS DOUBLE) * CASE WHEN m.fees = 0 THEN NULL ELSE CAST(m.fees - m.win AS DOUBLE) / CAST(m.fees AS DOUBLE) END modelled_nar,
  g.fees - g.winnings actual_nar, players, new_players, tournaments
FROM g LEFT JOIN m ON m.d = g.d AND m.gametype_id = g.gametype_id
