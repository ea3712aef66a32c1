-- Gaps between play days of veterans this year.
WITH vet AS (
  SELECT g.user_id, min(start_time) first_play, max(start_time) last_play, count(DISTINCT CAST(start_time AS DATE)) days_played,
    date_diff('day', CAST(max(p.createdate) AS DATE), CAST(min(start_time) AS DATE)) AS age_days
  FROM game_plays g JOIN players p USING (user_id)
  WHERE start_time >= TIMESTAMP '2026-05-01' AND start_time < TIMESTAMP '2026-05-31'
  GROUP BY g.user_id HAVING date_diff('day', CAST(max(p.createdate) AS DATE), CAST(min(start_time) AS DATE)) >= 30), d AS (SELECT DISTINCT g.user_id, CAST(start_time AS DATE) d FROM game_plays g JOIN vet USING (user_id)
  WHERE CAST(start_time AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-06-30'),
gaps AS (SELECT user_id, d, date_diff('day', coalesce(lag(d) OVER (PARTITION BY user_id ORDER BY d), DATE '2026-01-01'), d) gap FROM d)
SELECT vet.user_id, CAST(count(CASE WHEN gap >= 30 THEN 1 END) AS INTEGER) lapses_30, coalesce(max(gap), -999) max_gap,
  coalesce(avg(CASE WHEN gap >= 30 THEN gap END), -999) mean_gap_above, coalesce(avg(CASE WHEN gap < 30 THEN gap END), -999) mean_gap_below,
  coalesce(date_diff('day', max(d), DATE '2026-06-30'), -999) last_seen_days
FROM vet LEFT JOIN gaps USING (user_id) GROUP BY vet.user_id
