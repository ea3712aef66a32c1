-- Canonical key of each raw spend app, source and platform.
SELECT DISTINCT app, source, platform, regexp_replace(upper(app), '[^A-Z0-9]', '', 'g') canonical_app,
  regexp_replace(regexp_replace(upper(source), ' - (IOS|ANDROID)$', ''), '[^A-Z0-9]', '', 'g') canonical_network,
  regexp_replace(upper(platform), '[^A-Z0-9]', '', 'g') canonical_platform FROM spend_report
