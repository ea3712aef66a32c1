-- First-seen time of each identifier combination.
SELECT coalesce(idfv,'N/A') idfv, coalesce(user_id,'N/A') user_id, coalesce(idfa,'N/A') idfa,
  coalesce(android_id,'N/A') android_id, coalesce(install_id,'N/A') install_id, coalesce(synthetic_id,'N/A') synthetic_id,
  min(event_time) AS first_seen
FROM client_events GROUP BY 1,2,3,4,5,6
