-- Entry fees in the first 1, 3 and 7 days after first deposit.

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
), ftd AS (SELECT user_id, real_money_date AS a, createdate FROM players WHERE real_money_date >= TIMESTAMP '2026-03-01' AND real_money_date < TIMESTAMP '2026-04-01'), j AS (SELECT ftd.user_id, ftd.a, lp.trans_date t, lp.platform, -lp.amount fee FROM ftd LEFT JOIN lp
  ON lp.user_id = ftd.user_id AND lp.trans_type='SIGNUP' AND lp.amount <> 0 AND lp.trans_date >= ftd.a AND lp.trans_date <= ftd.a + INTERVAL 7 DAY),
g AS (SELECT user_id, coalesce(sum(CASE WHEN t <= a + INTERVAL 1 DAY THEN fee END), 0) f1, coalesce(sum(CASE WHEN t <= a + INTERVAL 3 DAY THEN fee END), 0) f3,
  coalesce(sum(fee), 0) f7, coalesce(sum(CASE WHEN platform='desktop' THEN fee END), 0) fd, coalesce(sum(CASE WHEN platform='moweb' THEN fee END), 0) fm,
  coalesce(sum(CASE WHEN platform='app' THEN fee END), 0) fa FROM j GROUP BY user_id)
SELECT user_id, f1 fees_1d, f3 fees_3d, f7 fees_7d, fd fees_7d_desktop, fm fees_7d_moweb, fa fees_7d_app,
  CAST((f1 = f7)::INTEGER + (f3 = f7)::INTEGER AS INTEGER) unchanged_windows FROM g
