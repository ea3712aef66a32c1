-- Per account and day: first and last app event and the count.
SELECT trim(user_id) AS user_id, event_day, min(event_time) first_event, max(event_time) last_event, count(*) events
FROM client_events WHERE regexp_full_match(trim(user_id), '[0-9]+') GROUP BY 1,2
