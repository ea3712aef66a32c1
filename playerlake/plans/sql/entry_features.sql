-- Entries and fee statistics of veterans in the window.
WITH vet AS (
  SELECT g.user_id, min(start_time) first_play, max(start_time) last_play, count(DISTINCT CAST(start_time AS DATE)) days_played,
    date_diff('day', CAST(max(p.createdate) AS DATE), CAST(min(start_time) AS DATE)) AS age_days
  FROM game_plays g JOIN players p USING (user_id)
  WHERE start_time >= TIMESTAMP '2026-05-01' AND start_time < TIMESTAMP '2026-05-31'
  GROUP BY g.user_id HAVING date_diff('day', CAST(max(p.createdate) AS DATE), CAST(min(start_time) AS DATE)) >= 30), e AS (
  SELECT g.user_id, g.tournament_id, t.ttemplate_id, CAST(t.fee AS DOUBLE) fee,
    EXISTS (SELECT 1 FROM ledger l WHERE l.trans_type='WINNINGS' AND l.user_id = g.user_id AND l.product_id = g.tournament_id) won
  FROM game_plays g JOIN vet USING (user_id) JOIN tournaments t USING (tournament_id)
  WHERE start_time >= TIMESTAMP '2026-05-01' AND start_time < TIMESTAMP '2026-05-31')
SELECT user_id, count(CASE WHEN fee = 0 THEN 1 END) free_entries, count(CASE WHEN fee > 0 THEN 1 END) paid_entries,
  count(CASE WHEN fee > 0 AND NOT won THEN 1 END) no_payout_entries, count(DISTINCT tournament_id) tournaments,
  count(DISTINCT ttemplate_id) templates, max(fee) max_fee, avg(fee) mean_fee, var_samp(fee) var_fee, median(fee) median_fee
FROM e GROUP BY user_id
