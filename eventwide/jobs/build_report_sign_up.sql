-- The daily sign_up report with first-value attribution per user-day.
WITH flat_log AS (
  SELECT event_date, ts, event_timestamp, event_name, user_pseudo_id, platform,
    list_filter(event_params, lambda p: p.key = 'session_id')[1].value.int_value AS session_id,
    CAST(list_filter(event_params, lambda p: p.key = 'group_id')[1].value.int_value AS VARCHAR) AS group_id_0,
    list_filter(event_params, lambda p: p.key = 'group_id')[1].value.string_value AS group_id_1,
    CAST(list_filter(event_params, lambda p: p.key = 'level')[1].value.int_value AS VARCHAR) AS level,
    list_filter(event_params, lambda p: p.key = 'method')[1].value.string_value AS method,
    app_info.id AS id, app_info.version AS version, geo.city AS city, device.mobile_brand_name AS mobile_brand_name, device.mobile_model_name AS mobile_model_name, device.language AS language, geo.country AS country
  FROM event_log WHERE event_name = 'sign_up'),
filled_log AS (
  SELECT event_date, ts, user_pseudo_id, id, platform, session_id, level, method,
    first_value(group_id_0 IGNORE NULLS) OVER (PARTITION BY user_pseudo_id, id, platform, event_date ORDER BY ts, group_id_0 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS group_id_0,
    first_value(group_id_1 IGNORE NULLS) OVER (PARTITION BY user_pseudo_id, id, platform, event_date ORDER BY ts, group_id_1 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS group_id_1,
    first_value(country IGNORE NULLS) OVER (PARTITION BY user_pseudo_id, id, platform, event_date ORDER BY ts, country ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS country
  FROM flat_log),
report_log AS (
  SELECT event_date, id, platform, method, group_id_0, group_id_1, country,
  count(user_pseudo_id) AS sign_up_times,
  count(DISTINCT user_pseudo_id) AS users
  FROM filled_log GROUP BY event_date, id, platform, method, group_id_0, group_id_1, country)
SELECT * FROM report_log
