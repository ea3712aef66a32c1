-- Paid installs, cost and CPI per app and day.
WITH raw AS (SELECT feed_row_id, app_name, platform, payload,
  replace(json_extract_string(payload, '$.install_original_request'), '\u0026', '&') req, replace(json_extract_string(payload, '$.install_devices_ids'), '\u0026', '&') dev FROM install_feed),
kv AS (SELECT *,
  CASE WHEN starts_with(trim(req), '{') THEN list_transform(json_keys(req), lambda x: {'k': x, 'v': json_extract_string(req, '$."' || x || '"')})
       WHEN req IS NOT NULL THEN list_transform(string_split(req, '&'), lambda x: {'k': split_part(x, '=', 1), 'v': CASE WHEN contains(x, '=') THEN substr(x, strpos(x, '=') + 1) END}) END kv_req,
  CASE WHEN starts_with(trim(dev), '{') THEN list_transform(json_keys(dev), lambda x: {'k': x, 'v': json_extract_string(dev, '$."' || x || '"')})
       WHEN dev IS NOT NULL THEN list_transform(string_split(dev, '&'), lambda x: {'k': split_part(x, '=', 1), 'v': CASE WHEN contains(x, '=') THEN substr(x, strpos(x, '=') + 1) END}) END kv_dev
  FROM raw),
c AS (SELECT feed_row_id, app_name, platform,
  nullif(replace(replace(json_extract_string(payload, '$.install_date_adjusted'), chr(10), ''), chr(13), ''), '') ida,
  nullif(replace(replace(json_extract_string(payload, '$.install_click_date_adjusted'), chr(10), ''), chr(13), ''), '') icd,
  nullif(replace(replace(json_extract_string(payload, '$.attribution_network_name'), chr(10), ''), chr(13), ''), '') network_name,
  left(nullif(replace(replace(json_extract_string(payload, '$.attribution_campaign'), chr(10), ''), chr(13), ''), ''), 80) campaign_id,
  json_extract_string(payload, '$.attribution_site') site, json_extract_string(payload, '$.attribution_creative') cre,
  nullif(replace(replace(json_extract_string(payload, '$.install_matched_on'), chr(10), ''), chr(13), ''), '') matched_on,
  nullif(replace(replace(json_extract_string(payload, '$.install_partner_device_id'), chr(10), ''), chr(13), ''), '') partner_device_id,
  nullif((list_filter(kv_dev, lambda e: e.k = 'idfa')[-1]).v, '') idfa0, nullif((list_filter(kv_dev, lambda e: e.k = 'idfv')[-1]).v, '') idfv0,
  nullif((list_filter(kv_dev, lambda e: e.k = 'adid')[-1]).v, '') adid, nullif((list_filter(kv_dev, lambda e: e.k = 'android_id')[-1]).v, '') android_id,
  coalesce(nullif((list_filter(kv_req, lambda e: e.k = 'cp_value1')[-1]).v, ''), nullif((list_filter(kv_req, lambda e: e.k = 'cp_1')[-1]).v, '')) request_cp_value1,
  left(coalesce(nullif((list_filter(kv_req, lambda e: e.k = 'campaignid')[-1]).v, ''), nullif((list_filter(kv_req, lambda e: e.k = 'iad-campaign-id')[-1]).v, ''), nullif((list_filter(kv_req, lambda e: e.k = 'campaign_id')[-1]).v, ''), nullif((list_filter(kv_req, lambda e: e.k = 'campaign_group_id')[-1]).v, '')), 80) request_campaign_id
  FROM kv),
flat AS (SELECT feed_row_id, app_name, platform,
  CAST(TIMESTAMP '1970-01-01' + to_microseconds(CAST(try_cast(ida AS DOUBLE) * 1000000 AS BIGINT)) AS TIMESTAMP) install_date,
  CAST(TIMESTAMP '1970-01-01' + to_microseconds(CAST(try_cast(icd AS DOUBLE) * 1000000 AS BIGINT)) AS TIMESTAMP) click_date,
  network_name, campaign_id,
  left(nullif(CASE WHEN starts_with(trim(site), '{') THEN json_extract_string(site, '$.site_id') ELSE site END, ''), 512) site_id,
  left(nullif(CASE WHEN starts_with(trim(cre), '{') THEN coalesce(json_extract_string(cre, '$.creative_id'), json_extract_string(cre, '$.creative')) ELSE cre END, ''), 255) creative_id,
  matched_on, partner_device_id,
  CASE WHEN length(idfa0) = 36 AND upper(idfa0) <> '00000000-0000-0000-0000-000000000000' THEN upper(idfa0) END idfa,
  CASE WHEN length(idfv0) = 36 AND upper(idfv0) <> '00000000-0000-0000-0000-000000000000' THEN upper(idfv0) END idfv,
  adid, android_id, request_cp_value1, request_campaign_id FROM c),
e AS (SELECT * FROM client_events WHERE NOT (idfv IS NULL OR idfv IN ('', 'undefined', '00000000-0000-0000-0000-000000000000'))),
pairs AS (SELECT idfv, user_id AS id, 'user_id' AS id_type, event_time FROM e WHERE NOT (user_id IS NULL OR user_id IN ('', 'undefined', '00000000-0000-0000-0000-000000000000')) UNION ALL SELECT idfv, idfa AS id, 'idfa' AS id_type, event_time FROM e WHERE NOT (idfa IS NULL OR idfa IN ('', 'undefined', '00000000-0000-0000-0000-000000000000')) UNION ALL SELECT idfv, android_id AS id, 'android_id' AS id_type, event_time FROM e WHERE NOT (android_id IS NULL OR android_id IN ('', 'undefined', '00000000-0000-0000-0000-000000000000')) UNION ALL SELECT idfv, install_id AS id, 'install_id' AS id_type, event_time FROM e WHERE NOT (install_id IS NULL OR install_id IN ('', 'undefined', '00000000-0000-0000-0000-000000000000')) UNION ALL SELECT idfv, synthetic_id AS id, 'synthetic_id' AS id_type, event_time FROM e WHERE NOT (synthetic_id IS NULL OR synthetic_id IN ('', 'undefined', '00000000-0000-0000-0000-000000000000'))),
idmap AS (SELECT idfv, id, id_type, min(event_time) AS first_seen FROM pairs GROUP BY 1,2,3),
res AS (SELECT f.feed_row_id,
  (SELECT arg_min_null(m.idfv, (m.first_seen, m.idfv)) FROM idmap m WHERE lower(f.platform) = 'ios' AND m.id_type = 'idfa' AND m.id = f.idfa) adv,
  CASE WHEN lower(f.platform) = 'ios' THEN (SELECT min(m.idfv) FROM idmap m WHERE m.idfv = f.idfv)
       WHEN lower(f.platform) = 'android' THEN (SELECT arg_min_null(m.idfv, (m.first_seen, m.idfv)) FROM idmap m WHERE m.id_type = 'android_id' AND m.id = f.android_id) END ven
  FROM flat f),
resolved AS (SELECT feed_row_id, coalesce(adv, ven) synthetic_id, CASE WHEN adv IS NOT NULL THEN 'advertising' WHEN ven IS NOT NULL THEN 'vendor' END matched_by FROM res),
inst AS (SELECT min(feed_row_id) feed_row_id, app_name, platform, install_date, click_date, network_name, campaign_id, site_id, creative_id, matched_on,
  partner_device_id, idfa, idfv, adid, android_id, request_cp_value1, request_campaign_id FROM flat GROUP BY ALL),
installs AS (SELECT i.*, r.synthetic_id FROM inst i LEFT JOIN resolved r USING (feed_row_id)),
first AS (SELECT * FROM installs WHERE synthetic_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY synthetic_id ORDER BY install_date NULLS FIRST, feed_row_id) = 1),
sp AS (SELECT start_date, app, source, platform, adn_campaign_id, adn_sub_campaign_id,
  coalesce(try_cast(CASE WHEN adn_cost IS NULL OR regexp_replace(trim(adn_cost), '^N/A\s*(\(.*)?$', '') = '' THEN '0' ELSE regexp_replace(trim(adn_cost), '^N/A\s*(\(.*)?$', '') END AS DOUBLE), 0) adn_cost,
  coalesce(try_cast(CASE WHEN adn_impressions IS NULL OR regexp_replace(trim(adn_impressions), '^N/A\s*(\(.*)?$', '') = '' THEN '0' ELSE regexp_replace(trim(adn_impressions), '^N/A\s*(\(.*)?$', '') END AS DOUBLE), 0) adn_impressions,
  coalesce(try_cast(CASE WHEN adn_clicks IS NULL OR regexp_replace(trim(adn_clicks), '^N/A\s*(\(.*)?$', '') = '' THEN '0' ELSE regexp_replace(trim(adn_clicks), '^N/A\s*(\(.*)?$', '') END AS DOUBLE), 0) adn_clicks,
  coalesce(try_cast(CASE WHEN adn_installs IS NULL OR regexp_replace(trim(adn_installs), '^N/A\s*(\(.*)?$', '') = '' THEN '0' ELSE regexp_replace(trim(adn_installs), '^N/A\s*(\(.*)?$', '') END AS DOUBLE), 0) adn_installs,
  updated_at FROM spend_report QUALIFY row_number() OVER (PARTITION BY start_date, app, source, platform, adn_campaign_id, adn_sub_campaign_id ORDER BY updated_at DESC, adn_cost DESC) = 1),
rollup AS (SELECT regexp_replace(upper(app), '[^A-Z0-9]', '', 'g') canonical_app,
  regexp_replace(regexp_replace(upper(source), ' - (IOS|ANDROID)$', ''), '[^A-Z0-9]', '', 'g') canonical_network,
  regexp_replace(upper(platform), '[^A-Z0-9]', '', 'g') canonical_platform, start_date,
  sum(adn_cost) cost, CAST(sum(CAST(adn_impressions AS BIGINT)) AS BIGINT) impressions, CAST(sum(CAST(adn_clicks AS BIGINT)) AS BIGINT) clicks, CAST(sum(CAST(adn_installs AS BIGINT)) AS BIGINT) installs
  FROM sp GROUP BY 1,2,3,4),
paid AS (SELECT regexp_replace(upper(app_name), '[^A-Z0-9]', '', 'g') canonical_app, CAST(install_date AS DATE) event_day, count(*) paid_installs
  FROM first WHERE lower(network_name) <> 'unattributed' GROUP BY 1,2),
cost AS (SELECT canonical_app, start_date event_day, sum(cost) cost FROM rollup GROUP BY 1,2)
SELECT canonical_app, event_day, paid_installs, cost, cost / paid_installs cpi FROM paid JOIN cost USING (canonical_app, event_day)
