-- Counts of current scores in fixed bins.
WITH latest AS (SELECT * FROM ltv_scores QUALIFY row_number() OVER (PARTITION BY subject_id, subject_id_type, predict_date, days_observation, days_horizon
  ORDER BY model_version DESC, updated_at DESC, uuid DESC) = 1), cur AS (SELECT * FROM latest WHERE predicted_iap_revenue IS NOT NULL), bins AS (SELECT * FROM (VALUES (0.0, 1.0), (1.0, 2.0), (2.0, 5.0), (5.0, 10.0), (10.0, 20.0), (20.0, 50.0), (50.0, 100.0), (100.0, NULL)) b(lo, hi))
SELECT lo bin_lo, hi bin_hi, (SELECT count(*) FROM cur WHERE (CASE WHEN predicted_iap_revenue < 0 THEN 0 ELSE predicted_iap_revenue END) >= lo
  AND (hi IS NULL OR (CASE WHEN predicted_iap_revenue < 0 THEN 0 ELSE predicted_iap_revenue END) < hi)) n FROM bins
