-- Every app with spend has spend on each day of the last week.
WITH sp AS (SELECT start_date, app, source, platform, adn_campaign_id, adn_sub_campaign_id,
  coalesce(try_cast(CASE WHEN adn_cost IS NULL OR regexp_replace(trim(adn_cost), '^N/A\s*(\(.*)?$', '') = '' THEN '0' ELSE regexp_replace(trim(adn_cost), '^N/A\s*(\(.*)?$', '') END AS DOUBLE), 0) adn_cost,
  coalesce(try_cast(CASE WHEN adn_impressions IS NULL OR regexp_replace(trim(adn_impressions), '^N/A\s*(\(.*)?$', '') = '' THEN '0' ELSE regexp_replace(trim(adn_impressions), '^N/A\s*(\(.*)?$', '') END AS DOUBLE), 0) adn_impressions,
  coalesce(try_cast(CASE WHEN adn_clicks IS NULL OR regexp_replace(trim(adn_clicks), '^N/A\s*(\(.*)?$', '') = '' THEN '0' ELSE regexp_replace(trim(adn_clicks), '^N/A\s*(\(.*)?$', '') END AS DOUBLE), 0) adn_clicks,
  coalesce(try_cast(CASE WHEN adn_installs IS NULL OR regexp_replace(trim(adn_installs), '^N/A\s*(\(.*)?$', '') = '' THEN '0' ELSE regexp_replace(trim(adn_installs), '^N/A\s*(\(.*)?$', '') END AS DOUBLE), 0) adn_installs,
  updated_at FROM spend_report QUALIFY row_number() OVER (PARTITION BY start_date, app, source, platform, adn_campaign_id, adn_sub_campaign_id ORDER BY updated_at DESC, adn_cost DESC) = 1),
rollup AS (SELECT regexp_replace(upper(app), '[^A-Z0-9]', '', 'g') canonical_app,
  regexp_replace(regexp_replace(upper(source), ' - (IOS|ANDROID)$', ''), '[^A-Z0-9]', '', 'g') canonical_network,
  regexp_replace(upper(platform), '[^A-Z0-9]', '', 'g') canonical_platform, start_date,
  sum(adn_cost) cost, CAST(sum(CAST(adn_impressions AS BIGINT)) AS BIGINT) impressions, CAST(sum(CAST(adn_clicks AS BIGINT)) AS BIGINT) clicks, CAST(sum(CAST(adn_installs AS BIGINT)) AS BIGINT) installs
  FROM sp GROUP BY 1,2,3,4)
SELECT 'spend_coverage' check_name, a.canonical_app || ':' || strftime(CAST(x AS DATE), '%Y-%m-%d') grp,
  (SELECT count(*) FROM rollup r WHERE r.canonical_app = a.canonical_app AND r.start_date = CAST(x AS DATE)) observed, 1 expected,
  (SELECT count(*) FROM rollup r WHERE r.canonical_app = a.canonical_app AND r.start_date = CAST(x AS DATE)) >= 1 passed
FROM (SELECT DISTINCT canonical_app FROM rollup) a, range(DATE '2026-06-24', DATE '2026-07-01', INTERVAL 1 DAY) t(x)
