-- Username and email shape and ban timing.
WITH p AS (SELECT user_id, trim(username) u, lower(trim(email)) e, createdate, user_banned_date FROM players),
q AS (SELECT *, CASE WHEN contains(e, '@') THEN regexp_extract(e, '^(.*)@[^@]*$', 1) END loc,
  CASE WHEN contains(e, '@') THEN regexp_extract(e, '@([^@]*)$', 1) END dom FROM p)
SELECT user_id, length(u) username_len, length(regexp_replace(u, '[^0-9]', '', 'g')) username_digits, length(loc) email_local_len,
  length(loc) - length(replace(loc, '.', '')) email_dots, dom email_domain,
  CASE WHEN dom IS NOT NULL THEN contains(dom, 'edu') OR contains(dom, 'student') END student,
  CASE WHEN loc IS NOT NULL THEN regexp_matches(loc, '(195[0-9]|19[6-9][0-9]|200[0-9]|201[0-5])') END has_year,
  date_diff('day', CAST(createdate AS DATE), CAST(user_banned_date AS DATE)) banned_days FROM q
