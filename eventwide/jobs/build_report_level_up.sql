-- The daily level_up report with first-value attribution per user-day.
WITH flat_log AS (
  SELECT event_date, ts, event_timestamp, event_name, user_pseudo_id, platform,
    list_filter(event_params, lambda p: p.key = 'session_id')[1].value.int_value AS session_id,
    CAST(list_filter(event_params, lambda p: p.key = 'group_id')[1].value.int_value AS VARCHAR) AS group_id,
    CAST(list_filter(event_params, lambda p: p.key = 'level')[1].value.int_value AS VARCHAR) AS level,
    app_info.id AS id, app_info.version AS version, geo.city AS city, device.mobile_brand_name AS mobile_brand_name, device.mobile_model_name AS mobile_model_name, device.language AS language, geo.country AS country
  FROM event_log WHERE event_name = 'level_up'),
filled_log AS (
  SELECT event_date, ts, user_pseudo_id, id, platform, session_id, level,
    first_value(group_id IGNORE NULLS) OVER (PARTITION BY user_pseudo_id, id, platform, event_date ORDER BY ts, group_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS group_id,
    first_value(country IGNORE NULLS) OVER (PARTITION BY user_pseudo_id, id, platform, event_date ORDER BY ts, country ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS country
  FROM flat_log),
report_log AS (
  SELECT event_date, id, platform, group_id, country,
  count(user_pseudo_id) AS level_up_times,
  max(CAST(level AS BIGINT)) AS max_level
  FROM filled_log GROUP BY event_date, id, platform, group_id, country)
SELECT * FROM report_log
