-- Hour-of-day shares of games for heavy players.
WITH h AS (SELECT user_id, hour(start_time) h, count(*) n FROM game_plays GROUP BY 1,2), t AS (SELECT user_id, sum(n) games FROM h GROUP BY 1 HAVING sum(n) >= 50),
v AS (SELECT g.user_id, max(t.games) games, list(coalesce(h.n, 0) / t.games ORDER BY g.x) s
  FROM (SELECT t.user_id, x FROM t, range(24) r(x)) g JOIN t USING (user_id) LEFT JOIN h ON h.user_id = g.user_id AND h.h = g.x GROUP BY g.user_id)
SELECT user_id, CAST(games AS BIGINT) games, s hour_shares FROM v
