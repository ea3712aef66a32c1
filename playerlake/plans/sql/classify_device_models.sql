-- OS family and device type of each device model.
SELECT device_model,
  CASE WHEN device_model IS NULL OR lower(device_model) LIKE 'iphone%' OR lower(device_model) LIKE 'ipad%' OR lower(device_model) LIKE 'ipod%'
            OR lower(device_model) LIKE 'imac%' OR lower(device_model) LIKE 'macbook%' THEN 'ios'
       WHEN lower(device_model) LIKE 'kf%' OR lower(device_model) LIKE 'kindle%' THEN 'amazon' ELSE 'android' END AS platform,
  CASE WHEN lower(device_model) LIKE 'iphone%' THEN 'iphone' WHEN lower(device_model) LIKE 'ipad%' THEN 'ipad'
       WHEN lower(device_model) LIKE 'ipod%' THEN 'ipod' WHEN lower(device_model) LIKE 'imac%' OR lower(device_model) LIKE 'macbook%' THEN 'apple laptop' END AS device_type
FROM (SELECT DISTINCT device_model FROM client_events)
