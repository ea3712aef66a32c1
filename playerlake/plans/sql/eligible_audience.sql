-- Accounts a feed may contact on the report day.
SELECT p.user_id, lower(trim(p.email)) AS email FROM players p
  WHERE p.user_banned = 0 AND p.email IS NOT NULL AND lower(trim(p.email)) <> ''
    AND NOT starts_with(lower(trim(p.email)), 'deleted') AND NOT contains(lower(trim(p.email)), 'noreply')
    AND EXISTS (SELECT 1 FROM logins l WHERE l.user_id = p.user_id
                AND CAST(l.activity_date AS DATE) BETWEEN DATE '2026-06-30' - 365 AND DATE '2026-06-30')
