-- Each source has rows on the report day.
SELECT 'arrival' check_name, grp, observed, 1 AS expected, observed >= 1 AS passed FROM (
  SELECT 'client_events' grp, count(*) observed FROM client_events WHERE CAST(event_time AS DATE) = DATE '2026-06-30'
  UNION ALL SELECT 'ledger', count(*) FROM ledger WHERE CAST(trans_date AS DATE) = DATE '2026-06-30'
  UNION ALL SELECT 'logins', count(*) FROM logins WHERE CAST(activity_date AS DATE) = DATE '2026-06-30'
  UNION ALL SELECT 'game_plays', count(*) FROM game_plays WHERE CAST(start_time AS DATE) = DATE '2026-06-30')
