-- Current row of the score history.
WITH latest AS (SELECT * FROM ltv_scores QUALIFY row_number() OVER (PARTITION BY subject_id, subject_id_type, predict_date, days_observation, days_horizon
  ORDER BY model_version DESC, updated_at DESC, uuid DESC) = 1), cur AS (SELECT * FROM latest WHERE predicted_iap_revenue IS NOT NULL)
SELECT * FROM latest
