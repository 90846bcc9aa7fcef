-- The wide table of level_up events.
SELECT event_date, ts, event_timestamp, event_name, user_pseudo_id, platform,
  list_filter(event_params, lambda p: p.key = 'session_id')[1].value.int_value AS session_id,
  CAST(list_filter(event_params, lambda p: p.key = 'group_id')[1].value.int_value AS VARCHAR) AS group_id,
  CAST(list_filter(event_params, lambda p: p.key = 'level')[1].value.int_value AS VARCHAR) AS level,
  app_info.id AS id, app_info.version AS version, geo.city AS city, device.mobile_brand_name AS mobile_brand_name, device.mobile_model_name AS mobile_model_name, device.language AS language, geo.country AS country
FROM event_log WHERE event_name = 'level_up'
