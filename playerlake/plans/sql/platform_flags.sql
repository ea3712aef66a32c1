-- Y/N login platform flags over the last 30 days.
WITH l AS (SELECT * FROM logins WHERE CAST(activity_date AS DATE) >= DATE '2026-05-31' AND CAST(activity_date AS DATE) < DATE '2026-06-30')
SELECT p.user_id,
  CASE WHEN EXISTS (SELECT 1 FROM l WHERE l.user_id = p.user_id AND platform_id = 1) THEN 'Y' ELSE 'N' END desktop_yn,
  CASE WHEN EXISTS (SELECT 1 FROM l WHERE l.user_id = p.user_id AND platform_id = 2) THEN 'Y' ELSE 'N' END moweb_yn,
  CASE WHEN EXISTS (SELECT 1 FROM l WHERE l.user_id = p.user_id AND platform_id >= 3) THEN 'Y' ELSE 'N' END app_yn
FROM players p
