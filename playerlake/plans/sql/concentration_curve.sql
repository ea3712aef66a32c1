-- Share of predicted revenue held by the top k percent of subjects.
WITH latest AS (SELECT * FROM ltv_scores QUALIFY row_number() OVER (PARTITION BY subject_id, subject_id_type, predict_date, days_observation, days_horizon
  ORDER BY model_version DESC, updated_at DESC, uuid DESC) = 1), cur AS (SELECT * FROM latest WHERE predicted_iap_revenue IS NOT NULL), s AS (SELECT subject_id, subject_id_type, sum(predicted_iap_revenue) v FROM cur GROUP BY 1,2),
r AS (SELECT v, sum(v) OVER (ORDER BY v DESC, subject_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) cum,
  row_number() OVER (ORDER BY v DESC, subject_id) rk FROM s),
t AS (SELECT count(*) n, sum(v) tot FROM s), k AS (SELECT range AS pct FROM range(1, 101))
SELECT k.pct, CAST(ceil(k.pct * t.n / 100.0) AS BIGINT) top_subjects,
  CASE WHEN t.tot = 0 OR t.tot IS NULL THEN 0 ELSE coalesce((SELECT cum FROM r WHERE rk = ceil(k.pct * t.n / 100.0)), 0) / t.tot END cum_share
FROM k, t
