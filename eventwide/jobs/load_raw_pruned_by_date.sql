-- The purchase table after an insert-only load of the later delivery matched within the same date
-- (NULL equals nothing).
WITH fresh AS (
  SELECT b.* FROM event_batch b
  WHERE NOT EXISTS (SELECT 1 FROM event_log l WHERE l.event_date = b.event_date AND l.user_pseudo_id = b.user_pseudo_id AND l.app_info.id = b.app_info.id AND l.platform = b.platform AND l.event_name = b.event_name AND l.event_timestamp = b.event_timestamp))
SELECT event_date, ts, event_timestamp, event_name, user_pseudo_id, platform,
  list_filter(event_params, lambda p: p.key = 'session_id')[1].value.int_value AS session_id,
  CAST(list_filter(event_params, lambda p: p.key = 'group_id')[1].value.int_value AS VARCHAR) AS group_id,
  list_filter(event_params, lambda p: p.key = 'priceCents')[1].value.int_value AS price_cents,
  list_filter(event_params, lambda p: p.key = 'amount')[1].value.double_value AS amount,
  list_filter(event_params, lambda p: p.key = 'currency')[1].value.string_value AS currency,
  app_info.id AS id, app_info.version AS version, geo.city AS city, device.mobile_brand_name AS mobile_brand_name, device.mobile_model_name AS mobile_model_name, device.language AS language, geo.country AS country
FROM event_log WHERE event_name = 'purchase'
UNION ALL
SELECT event_date, ts, event_timestamp, event_name, user_pseudo_id, platform,
  list_filter(event_params, lambda p: p.key = 'session_id')[1].value.int_value AS session_id,
  CAST(list_filter(event_params, lambda p: p.key = 'group_id')[1].value.int_value AS VARCHAR) AS group_id,
  list_filter(event_params, lambda p: p.key = 'priceCents')[1].value.int_value AS price_cents,
  list_filter(event_params, lambda p: p.key = 'amount')[1].value.double_value AS amount,
  list_filter(event_params, lambda p: p.key = 'currency')[1].value.string_value AS currency,
  app_info.id AS id, app_info.version AS version, geo.city AS city, device.mobile_brand_name AS mobile_brand_name, device.mobile_model_name AS mobile_model_name, device.language AS language, geo.country AS country
FROM fresh WHERE event_name = 'purchase'
