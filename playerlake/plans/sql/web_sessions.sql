-- Web play sessions per account, 20-minute gaps.
WITH g AS (SELECT user_id, start_time, lag(start_time) OVER (PARTITION BY user_id ORDER BY start_time) prev FROM game_plays),
f AS (SELECT *, CASE WHEN prev IS NULL OR epoch_us(start_time) - epoch_us(prev) > 1200000000 THEN 1 ELSE 0 END AS nw FROM g),
s AS (SELECT *, sum(nw) OVER (PARTITION BY user_id ORDER BY start_time, nw DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) sid FROM f)
SELECT user_id, CAST(sid AS INTEGER) AS session, min(start_time) start_time, max(start_time) end_time,
  (epoch_us(max(start_time)) - epoch_us(min(start_time))) // 1000000 AS duration_seconds
FROM s GROUP BY user_id, sid
