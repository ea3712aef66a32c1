-- Device of each cash entry: latest app event at or before it, else the last-used device.
WITH e AS (SELECT int_trans_id, user_id, trans_date, -amount cef,
  (trans_date AT TIME ZONE 'America/New_York') AT TIME ZONE 'America/Los_Angeles' t
  FROM ledger WHERE trans_type = 'SIGNUP' AND amount <> 0),
ev AS (SELECT CAST(trim(user_id) AS BIGINT) user_id, idfv, event_time FROM client_events
  WHERE idfv IS NOT NULL AND regexp_full_match(trim(user_id), '[0-9]+')),
at_or_before AS (SELECT e.int_trans_id, arg_min_null(ev.idfv, (-epoch_us(ev.event_time), ev.idfv)) idfv
  FROM e JOIN ev ON ev.user_id = e.user_id AND ev.event_time <= e.t GROUP BY 1),
lastdev AS (SELECT user_id, idfv, max(event_time) m FROM ev GROUP BY 1,2),
fb AS (SELECT user_id, arg_min_null(idfv, (-epoch_us(m), idfv)) idfv FROM lastdev GROUP BY 1)
SELECT e.int_trans_id, e.user_id, e.trans_date, e.cef, coalesce(a.idfv, fb.idfv) idfv,
  CASE WHEN a.idfv IS NOT NULL THEN 'asof' ELSE 'fallback' END attributed_by
FROM e LEFT JOIN at_or_before a USING (int_trans_id) LEFT JOIN fb USING (user_id)
WHERE coalesce(a.idfv, fb.idfv) IS NOT NULL
