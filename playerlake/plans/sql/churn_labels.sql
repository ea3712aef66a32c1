-- Veterans with no game in the 30 days after the window.
WITH vet AS (
  SELECT g.user_id, min(start_time) first_play, max(start_time) last_play, count(DISTINCT CAST(start_time AS DATE)) days_played,
    date_diff('day', CAST(max(p.createdate) AS DATE), CAST(min(start_time) AS DATE)) AS age_days
  FROM game_plays g JOIN players p USING (user_id)
  WHERE start_time >= TIMESTAMP '2026-05-01' AND start_time < TIMESTAMP '2026-05-31'
  GROUP BY g.user_id HAVING date_diff('day', CAST(max(p.createdate) AS DATE), CAST(min(start_time) AS DATE)) >= 30)
SELECT user_id, CASE WHEN EXISTS (SELECT 1 FROM game_plays g WHERE g.user_id = vet.user_id
  AND start_time >= TIMESTAMP '2026-05-31' AND start_time < TIMESTAMP '2026-06-30') THEN 0 ELSE 1 END churned FROM vet
