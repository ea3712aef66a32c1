-- Play-time and fee shares per platform of veterans in the window.
WITH ev AS (SELECT idfv, event_time, event_day, device_model, user_id FROM client_events WHERE idfv IS NOT NULL),
lagged AS (SELECT *, lag(event_time) OVER (PARTITION BY idfv ORDER BY event_time) AS prev FROM ev),
flagged AS (SELECT *, CASE WHEN prev IS NULL OR epoch_us(event_time) - epoch_us(prev) > 900000000 THEN 1 ELSE 0 END AS is_new FROM lagged),
numbered AS (SELECT *, sum(is_new) OVER (PARTITION BY idfv ORDER BY event_time, is_new DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM flagged),
s0 AS (SELECT idfv, sid, min(event_time) start_ts, max(event_time) end_ts, min(event_day) event_day, left(max(device_model), 80) device_model
  FROM numbered GROUP BY idfv, sid HAVING (epoch_us(max(event_time)) - epoch_us(min(event_time))) // 1000000 > 0),
sessions AS (SELECT event_day, idfv, CAST(row_number() OVER (PARTITION BY idfv, event_day ORDER BY start_ts) AS INTEGER) AS session, start_ts, end_ts,
  (epoch_us(end_ts) - epoch_us(start_ts)) // 1000000 AS duration_s,
  CASE WHEN device_model IS NULL OR lower(device_model) LIKE 'iphone%' OR lower(device_model) LIKE 'ipad%' OR lower(device_model) LIKE 'ipod%'
            OR lower(device_model) LIKE 'imac%' OR lower(device_model) LIKE 'macbook%' THEN 'ios'
       WHEN lower(device_model) LIKE 'kf%' OR lower(device_model) LIKE 'kindle%' THEN 'amazon' ELSE 'android' END AS platform,
  CASE WHEN lower(device_model) LIKE 'iphone%' THEN 'iphone' WHEN lower(device_model) LIKE 'ipad%' THEN 'ipad'
       WHEN lower(device_model) LIKE 'ipod%' THEN 'ipod' WHEN lower(device_model) LIKE 'imac%' OR lower(device_model) LIKE 'macbook%' THEN 'apple laptop' END AS device_type,
  device_model, sid FROM s0),
device_days AS (SELECT event_day, idfv, min(start_ts) first_active, max(end_ts) last_active, count(*) sessions, sum(duration_s) play_duration_s,
  max(platform) platform, max(device_type) device_type, max(device_model) device_model FROM sessions GROUP BY 1,2),
devices AS (SELECT idfv, min(event_day) install_day, min(first_active) install_time, max(last_active) last_active, count(*) active_days,
  max(platform) platform, max(device_type) device_type, max(device_model) device_model FROM device_days GROUP BY 1),
pairs AS (SELECT DISTINCT trim(nb.user_id) AS user_id, s.idfv, s.start_ts, s.duration_s, s.event_day
  FROM numbered nb JOIN sessions s ON s.idfv = nb.idfv AND s.sid = nb.sid WHERE regexp_full_match(trim(nb.user_id), '[0-9]+')),
vet AS (
  SELECT g.user_id, min(start_time) first_play, max(start_time) last_play, count(DISTINCT CAST(start_time AS DATE)) days_played,
    date_diff('day', CAST(max(p.createdate) AS DATE), CAST(min(start_time) AS DATE)) AS age_days
  FROM game_plays g JOIN players p USING (user_id)
  WHERE start_time >= TIMESTAMP '2026-05-01' AND start_time < TIMESTAMP '2026-05-31'
  GROUP BY g.user_id HAVING date_diff('day', CAST(max(p.createdate) AS DATE), CAST(min(start_time) AS DATE)) >= 30),
wg AS (SELECT user_id, start_time, lag(start_time) OVER (PARTITION BY user_id ORDER BY start_time) prev FROM game_plays),
wf AS (SELECT *, CASE WHEN prev IS NULL OR epoch_us(start_time) - epoch_us(prev) > 1200000000 THEN 1 ELSE 0 END AS nw FROM wg),
ws AS (SELECT *, sum(nw) OVER (PARTITION BY user_id ORDER BY start_time, nw DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) sid FROM wf),
web AS (SELECT user_id, min(start_time) st, (epoch_us(max(start_time)) - epoch_us(min(start_time))) // 1000000 dur FROM ws GROUP BY user_id, sid),
app AS (SELECT CAST(user_id AS BIGINT) user_id, start_ts st, duration_s dur FROM pairs),
lp AS (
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
f AS (SELECT user_id, coalesce(sum(CASE WHEN platform='desktop' THEN -amount END), 0) fd, coalesce(sum(CASE WHEN platform='moweb' THEN -amount END), 0) fm,
  coalesce(sum(CASE WHEN platform='app' THEN -amount END), 0) fa FROM lp WHERE trans_type='SIGNUP' AND amount <> 0
  AND trans_date >= TIMESTAMP '2026-05-01' AND trans_date < TIMESTAMP '2026-05-31' GROUP BY 1),
t AS (SELECT v.user_id, coalesce((SELECT sum(dur) FROM web w WHERE w.user_id = v.user_id AND st >= TIMESTAMP '2026-05-01' AND st < TIMESTAMP '2026-05-31'), 0) tw,
  coalesce((SELECT sum(dur) FROM app w WHERE w.user_id = v.user_id AND st >= TIMESTAMP '2026-05-01' AND st < TIMESTAMP '2026-05-31'), 0) ta FROM vet v)
SELECT t.user_id, tw / (tw + ta + 0.000001) time_web, ta / (tw + ta + 0.000001) time_app,
  CAST(coalesce(fd, 0) AS DOUBLE) / (coalesce(fd + fm + fa, 0) + 0.000001) fee_desktop,
  CAST(coalesce(fm, 0) AS DOUBLE) / (coalesce(fd + fm + fa, 0) + 0.000001) fee_moweb,
  CAST(coalesce(fa, 0) AS DOUBLE) / (coalesce(fd + fm + fa, 0) + 0.000001) fee_app
FROM t LEFT JOIN f USING (user_id)
