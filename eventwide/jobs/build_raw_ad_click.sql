-- The wide table of ad_click events.
SELECT event_date, ts, event_timestamp, event_name, user_pseudo_id, platform,
  list_filter(event_params, lambda p: p.key = 'session_id')[1].value.int_value AS session_id,
  CAST(list_filter(event_params, lambda p: p.key = 'group_id')[1].value.int_value AS VARCHAR) AS group_id,
  list_filter(event_params, lambda p: p.key = 'playType')[1].value.string_value AS play_type_0,
  CAST(list_filter(event_params, lambda p: p.key = 'play_type')[1].value.int_value AS VARCHAR) AS play_type_1,
  CAST(list_filter(event_params, lambda p: p.key = 'adUnitId')[1].value.int_value AS VARCHAR) AS ad_unit_id_0,
  CAST(list_filter(event_params, lambda p: p.key = 'ad_unit_id')[1].value.int_value AS VARCHAR) AS ad_unit_id_1,
  app_info.id AS id, app_info.version AS version, geo.city AS city, device.mobile_brand_name AS mobile_brand_name, device.mobile_model_name AS mobile_model_name, device.language AS language, geo.country AS country
FROM event_log WHERE event_name = 'ad_click'
