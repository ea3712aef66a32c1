-- Cleaned touches, each once.
WITH t0 AS (SELECT file_name, inserted_on, nullif(kind, '') kind, nullif(app_name, '') app_name, nullif(platform, '') platform,
  nullif(replace(nullif(network_name, ''), '`', ''), '') network_name, nullif(campaign, '') campaign, nullif(site_id, '') site_id,
  nullif(creative, '') creative, nullif(tracker_id, '') tracker_id, click_date,
  CASE WHEN length(nullif(idfa, '')) = 36 AND upper(idfa) <> '00000000-0000-0000-0000-000000000000' THEN upper(idfa) END idfa,
  CASE WHEN length(nullif(idfv, '')) = 36 AND upper(idfv) <> '00000000-0000-0000-0000-000000000000' THEN upper(idfv) END idfv,
  coalesce(nullif(adid, ''), nullif(device_id, '')) adid, nullif(android_id, '') android_id FROM touch_feed),
t1 AS (SELECT *, CASE WHEN lower(platform) = 'ios' THEN idfa WHEN lower(platform) = 'android' THEN adid END id1,
  CASE WHEN lower(platform) = 'ios' THEN idfv WHEN lower(platform) = 'android' THEN android_id END id2 FROM t0),
touches AS (SELECT kind, app_name, platform, network_name, campaign, site_id, creative, tracker_id, click_date, idfa, idfv, adid, android_id, id1, id2,
  min(inserted_on) inserted_on, arg_min_null(file_name, (inserted_on, file_name)) file_name FROM t1 GROUP BY ALL)
SELECT * FROM touches
