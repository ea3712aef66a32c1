-- Favourite games, type, platform and app use over 120 days.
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
g AS (SELECT * FROM game_plays WHERE start_time >= TIMESTAMP '2026-06-30' - INTERVAL 120 DAY AND start_time < TIMESTAMP '2026-06-30'),
gt AS (SELECT user_id, gametype_id, count(*) n, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, gametype_id) r FROM g GROUP BY 1,2),
tt AS (SELECT g.user_id, t.type, count(*) n, row_number() OVER (PARTITION BY g.user_id ORDER BY count(*) DESC, t.type) r
  FROM g JOIN tournaments t USING (tournament_id) GROUP BY 1,2),
pf AS (SELECT user_id, platform, sum(-amount) s, row_number() OVER (PARTITION BY user_id ORDER BY sum(-amount) DESC, platform) r FROM lp
  WHERE trans_type='SIGNUP' AND amount <> 0 AND platform IS NOT NULL AND trans_date >= TIMESTAMP '2026-06-30' - INTERVAL 120 DAY
  AND trans_date < TIMESTAMP '2026-06-30' GROUP BY 1,2)
SELECT u.user_id, (SELECT gametype_id FROM gt WHERE gt.user_id = u.user_id AND r = 1) fav1,
  (SELECT gametype_id FROM gt WHERE gt.user_id = u.user_id AND r = 2) fav2,
  (SELECT type FROM tt WHERE tt.user_id = u.user_id AND r = 1) top_type,
  (SELECT platform FROM pf WHERE pf.user_id = u.user_id AND r = 1) top_platform,
  CASE WHEN EXISTS (SELECT 1 FROM logins l WHERE l.user_id = u.user_id AND platform_id >= 3) THEN 'Y' ELSE 'N' END app_user
FROM (SELECT DISTINCT user_id FROM g) u
