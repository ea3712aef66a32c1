-- Newest registered revenue model per version, observation and horizon.
WITH p AS (SELECT DISTINCT model_filepath FROM ltv_scores WHERE regexp_full_match(model_filepath, 'models/ltv/v([0-9]+)/obs([0-9]+)_h([0-9]+)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.bin')),
q AS (SELECT CAST(regexp_extract(model_filepath, 'v([0-9]+)/', 1) AS INTEGER) model_version,
  CAST(regexp_extract(model_filepath, '/obs([0-9]+)_', 1) AS INTEGER) days_observation,
  CAST(regexp_extract(model_filepath, '_h([0-9]+)_', 1) AS INTEGER) days_horizon,
  try_cast(regexp_extract(model_filepath, '_([0-9]{4}-[0-9]{2}-[0-9]{2})\.bin', 1) AS DATE) model_date, model_filepath FROM p)
SELECT model_version, days_observation, days_horizon, arg_max_null(model_date, (model_date, model_filepath)) model_date,
  arg_max_null(model_filepath, (model_date, model_filepath)) model_filepath
FROM q WHERE model_date <= DATE '2026-06-30' GROUP BY 1,2,3
