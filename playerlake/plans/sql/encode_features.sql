-- Country code, digits-only zip and null share of the profile.
SELECT user_id, coalesce(list_position(['US','CA','GB','DE','MX','AU','FR','BR'], upper(trim(country))) - 1, -1) country_code,
  CASE WHEN zip IS NULL OR regexp_replace(zip, '[^0-9]', '', 'g') = '' THEN -999 ELSE CAST(regexp_replace(zip, '[^0-9]', '', 'g') AS BIGINT) END zip_num,
  ((email IS NULL)::INTEGER + (advertiser_id IS NULL)::INTEGER + (country IS NULL)::INTEGER + (state IS NULL)::INTEGER + (zip IS NULL)::INTEGER) / 5.0 null_share
FROM players
