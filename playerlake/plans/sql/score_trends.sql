-- Count, mean and deciles of current scores per install day and horizon.
WITH latest AS (SELECT * FROM ltv_scores QUALIFY row_number() OVER (PARTITION BY subject_id, subject_id_type, predict_date, days_observation, days_horizon
  ORDER BY model_version DESC, updated_at DESC, uuid DESC) = 1), cur AS (SELECT * FROM latest WHERE predicted_iap_revenue IS NOT NULL)
SELECT install_date, days_observation, days_horizon, count(*) n, avg(predicted_iap_revenue) mean,
  quantile_cont(predicted_iap_revenue, 0.1) p10,
  quantile_cont(predicted_iap_revenue, 0.2) p20,
  quantile_cont(predicted_iap_revenue, 0.3) p30,
  quantile_cont(predicted_iap_revenue, 0.4) p40,
  quantile_cont(predicted_iap_revenue, 0.5) p50,
  quantile_cont(predicted_iap_revenue, 0.6) p60,
  quantile_cont(predicted_iap_revenue, 0.7) p70,
  quantile_cont(predicted_iap_revenue, 0.8) p80,
  quantile_cont(predicted_iap_revenue, 0.9) p90
FROM cur WHERE install_date BETWEEN DATE '2026-05-31' AND DATE '2026-06-30' GROUP BY 1,2,3
