-- Raw network names without a mapping yet.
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
  adid, android_id, request_cp_value1, request_campaign_id FROM c)
SELECT network_name, platform, regexp_replace(regexp_replace(upper(network_name), ' - (IOS|ANDROID)$', ''), '[^A-Z0-9]', '', 'g') canonical_network,
  min(install_date) first_seen FROM flat WHERE network_name IS NOT NULL GROUP BY 1,2
