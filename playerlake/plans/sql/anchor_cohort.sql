-- Accounts registered in March, anchored at registration.
SELECT user_id, createdate AS anchor_time FROM players WHERE createdate >= TIMESTAMP '2026-03-01' AND createdate < TIMESTAMP '2026-04-01'
