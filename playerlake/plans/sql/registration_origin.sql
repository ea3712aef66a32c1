-- App or web signup from the first login.
WITH fl AS (SELECT user_id, arg_min_null(platform_id, (activity_date, -platform_id)) AS fp,
                   min(activity_date) AS fa FROM logins GROUP BY 1)
SELECT p.user_id, p.createdate, fl.fp AS first_login_platform,
  CASE WHEN fl.fp >= 3 AND CAST(fl.fa AS DATE) = CAST(p.createdate AS DATE) THEN 'app' ELSE 'web' END AS origin
FROM players p LEFT JOIN fl USING (user_id)
