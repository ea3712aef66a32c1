-- Plays per game type and favourite of veterans in the window.
WITH vet AS (
  SELECT g.user_id, min(start_time) first_play, max(start_time) last_play, count(DISTINCT CAST(start_time AS DATE)) days_played,
    date_diff('day', CAST(max(p.createdate) AS DATE), CAST(min(start_time) AS DATE)) AS age_days
  FROM game_plays g JOIN players p USING (user_id)
  WHERE start_time >= TIMESTAMP '2026-05-01' AND start_time < TIMESTAMP '2026-05-31'
  GROUP BY g.user_id HAVING date_diff('day', CAST(max(p.createdate) AS DATE), CAST(min(start_time) AS DATE)) >= 30), c AS (SELECT g.user_id, gametype_id, count(*) n FROM game_plays g JOIN vet USING (user_id)
  WHERE start_time >= TIMESTAMP '2026-05-01' AND start_time < TIMESTAMP '2026-05-31' GROUP BY 1,2)
SELECT user_id, sum(n) plays, count(*) distinct_games, arg_min_null(gametype_id, (-n, gametype_id)) favourite, max(n) / sum(n) favourite_share
FROM c GROUP BY user_id
