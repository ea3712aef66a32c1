-- Time-of-day and calendar parts of the first deposit.
WITH ftd AS (SELECT user_id, real_money_date AS a, createdate FROM players WHERE real_money_date >= TIMESTAMP '2026-03-01' AND real_money_date < TIMESTAMP '2026-04-01')
SELECT user_id, sin(2 * pi() * (hour(a) + minute(a) / 60.0 + second(a) / 3600.0) / 24) hour_sin,
  cos(2 * pi() * (hour(a) + minute(a) / 60.0 + second(a) / 3600.0) / 24) hour_cos,
  dayofweek(a) + 1 day_of_week, month(a) AS "month", quarter(a) AS "quarter", weekofyear(a) iso_week,
  date_diff('day', CAST(createdate AS DATE), CAST(a AS DATE)) days_to_ftd FROM ftd
