-- Established accounts active in the May window.
WITH vet AS (
  SELECT g.user_id, min(start_time) first_play, max(start_time) last_play, count(DISTINCT CAST(start_time AS DATE)) days_played,
    date_diff('day', CAST(max(p.createdate) AS DATE), CAST(min(start_time) AS DATE)) AS age_days
  FROM game_plays g JOIN players p USING (user_id)
  WHERE start_time >= TIMESTAMP '2026-05-01' AND start_time < TIMESTAMP '2026-05-31'
  GROUP BY g.user_id HAVING date_diff('day', CAST(max(p.createdate) AS DATE), CAST(min(start_time) AS DATE)) >= 30)
SELECT v.user_id, first_play, last_play, days_played, date_diff('day', CAST(last_play AS DATE), DATE '2026-05-30') recency_days,
  age_days, (epoch_us(first_game_played_date) - epoch_us(createdate)) / 3600000000.0 hours_to_first_game,
  (epoch_us(real_money_date) - epoch_us(createdate)) / 3600000000.0 hours_to_ftd
FROM vet v JOIN players p USING (user_id)
