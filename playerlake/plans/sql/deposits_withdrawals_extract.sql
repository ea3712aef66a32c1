-- Deposit and withdrawal app events once per event id.
SELECT event_id, arg_min_null(event_time, loaded_at) event_time, arg_min_null(event_day, loaded_at) event_day,
  arg_min_null(lower(trim(event_name)), loaded_at) event_name, arg_min_null(idfv, loaded_at) idfv, arg_min_null(user_id, loaded_at) user_id,
  arg_min_null(platform, loaded_at) platform, arg_min_null(num_attr1, loaded_at) amount, arg_min_null(str_attr1, loaded_at) method,
  min(loaded_at) loaded_at
FROM client_events WHERE lower(trim(event_name)) IN ('deposit','withdrawal') GROUP BY event_id
