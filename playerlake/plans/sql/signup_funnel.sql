-- Daily guests, registrations by first-login platform, first games and FTDs.
WITH days AS (SELECT CAST(d AS DATE) AS event_day FROM range(DATE '2026-01-01', DATE '2026-07-01', INTERVAL 1 DAY) t(d)),
fl AS (SELECT user_id, arg_min_null(platform_id, (activity_date, -platform_id)) AS fp FROM logins GROUP BY 1),
p AS (SELECT p.*, fl.fp FROM players p LEFT JOIN fl USING (user_id)),
c AS (SELECT CAST(createdate AS DATE) AS d, count(CASE WHEN guest_play_account='t' THEN 1 END) guests,
  count(CASE WHEN guest_play_account='f' THEN 1 END) registrations,
  count(CASE WHEN guest_play_account='f' AND fp=1 THEN 1 END) reg_desktop,
  count(CASE WHEN guest_play_account='f' AND fp=2 THEN 1 END) reg_moweb,
  count(CASE WHEN guest_play_account='f' AND fp>=3 THEN 1 END) reg_app,
  count(CASE WHEN CAST(real_money_date AS DATE) = CAST(createdate AS DATE) THEN 1 END) same_day_ftds FROM p GROUP BY 1),
fg AS (SELECT CAST(first_game_played_date AS DATE) d, count(*) n FROM players GROUP BY 1),
ft AS (SELECT CAST(real_money_date AS DATE) d, count(*) n FROM players GROUP BY 1)
SELECT days.event_day, coalesce(guests,0) guests, coalesce(registrations,0) registrations, coalesce(reg_desktop,0) reg_desktop,
  coalesce(reg_moweb,0) reg_moweb, coalesce(reg_app,0) reg_app, coalesce(fg.n,0) first_games, coalesce(ft.n,0) ftds,
  coalesce(same_day_ftds,0) same_day_ftds
FROM days LEFT JOIN c ON c.d = days.event_day LEFT JOIN fg ON fg.d = days.event_day LEFT JOIN ft ON ft.d = days.event_day
