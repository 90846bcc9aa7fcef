-- Rows per table before and after merging the later delivery into every table.
WITH merged AS (
  SELECT * FROM event_log
  UNION ALL
  SELECT b.* FROM event_batch b
  WHERE NOT EXISTS (SELECT 1 FROM event_log l WHERE l.user_pseudo_id = b.user_pseudo_id AND l.app_info.id = b.app_info.id AND l.platform = b.platform AND l.event_name = b.event_name AND l.event_timestamp = b.event_timestamp)),
flat_purchase_log AS (
  SELECT event_date, ts, event_timestamp, event_name, user_pseudo_id, platform,
    list_filter(event_params, lambda p: p.key = 'session_id')[1].value.int_value AS session_id,
    CAST(list_filter(event_params, lambda p: p.key = 'group_id')[1].value.int_value AS VARCHAR) AS group_id,
    list_filter(event_params, lambda p: p.key = 'priceCents')[1].value.int_value AS price_cents,
    list_filter(event_params, lambda p: p.key = 'amount')[1].value.double_value AS amount,
    list_filter(event_params, lambda p: p.key = 'currency')[1].value.string_value AS currency,
    app_info.id AS id, app_info.version AS version, geo.city AS city, device.mobile_brand_name AS mobile_brand_name, device.mobile_model_name AS mobile_model_name, device.language AS language, geo.country AS country
  FROM event_log WHERE event_name = 'purchase'),
filled_purchase_log AS (
  SELECT event_date, ts, user_pseudo_id, id, platform, session_id, price_cents, amount, currency,
    first_value(group_id IGNORE NULLS) OVER (PARTITION BY user_pseudo_id, id, platform, event_date ORDER BY ts, group_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS group_id,
    first_value(country IGNORE NULLS) OVER (PARTITION BY user_pseudo_id, id, platform, event_date ORDER BY ts, country ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS country
  FROM flat_purchase_log),
report_purchase_log AS (
  SELECT event_date, id, platform, currency, group_id, country,
  count(user_pseudo_id) AS purchase_times,
  CAST(sum(price_cents) AS BIGINT) AS revenue_cents,
  count(DISTINCT user_pseudo_id) AS users,
  avg(amount) AS avg_amount
  FROM filled_purchase_log GROUP BY event_date, id, platform, currency, group_id, country),
flat_purchase_m AS (
  SELECT event_date, ts, event_timestamp, event_name, user_pseudo_id, platform,
    list_filter(event_params, lambda p: p.key = 'session_id')[1].value.int_value AS session_id,
    CAST(list_filter(event_params, lambda p: p.key = 'group_id')[1].value.int_value AS VARCHAR) AS group_id,
    list_filter(event_params, lambda p: p.key = 'priceCents')[1].value.int_value AS price_cents,
    list_filter(event_params, lambda p: p.key = 'amount')[1].value.double_value AS amount,
    list_filter(event_params, lambda p: p.key = 'currency')[1].value.string_value AS currency,
    app_info.id AS id, app_info.version AS version, geo.city AS city, device.mobile_brand_name AS mobile_brand_name, device.mobile_model_name AS mobile_model_name, device.language AS language, geo.country AS country
  FROM merged WHERE event_name = 'purchase'),
filled_purchase_m AS (
  SELECT event_date, ts, user_pseudo_id, id, platform, session_id, price_cents, amount, currency,
    first_value(group_id IGNORE NULLS) OVER (PARTITION BY user_pseudo_id, id, platform, event_date ORDER BY ts, group_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS group_id,
    first_value(country IGNORE NULLS) OVER (PARTITION BY user_pseudo_id, id, platform, event_date ORDER BY ts, country ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS country
  FROM flat_purchase_m),
report_purchase_m AS (
  SELECT event_date, id, platform, currency, group_id, country,
  count(user_pseudo_id) AS purchase_times,
  CAST(sum(price_cents) AS BIGINT) AS revenue_cents,
  count(DISTINCT user_pseudo_id) AS users,
  avg(amount) AS avg_amount
  FROM filled_purchase_m GROUP BY event_date, id, platform, currency, group_id, country),
flat_level_up_log AS (
  SELECT event_date, ts, event_timestamp, event_name, user_pseudo_id, platform,
    list_filter(event_params, lambda p: p.key = 'session_id')[1].value.int_value AS session_id,
    CAST(list_filter(event_params, lambda p: p.key = 'group_id')[1].value.int_value AS VARCHAR) AS group_id,
    CAST(list_filter(event_params, lambda p: p.key = 'level')[1].value.int_value AS VARCHAR) AS level,
    app_info.id AS id, app_info.version AS version, geo.city AS city, device.mobile_brand_name AS mobile_brand_name, device.mobile_model_name AS mobile_model_name, device.language AS language, geo.country AS country
  FROM event_log WHERE event_name = 'level_up'),
filled_level_up_log AS (
  SELECT event_date, ts, user_pseudo_id, id, platform, session_id, level,
    first_value(group_id IGNORE NULLS) OVER (PARTITION BY user_pseudo_id, id, platform, event_date ORDER BY ts, group_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS group_id,
    first_value(country IGNORE NULLS) OVER (PARTITION BY user_pseudo_id, id, platform, event_date ORDER BY ts, country ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS country
  FROM flat_level_up_log),
report_level_up_log AS (
  SELECT event_date, id, platform, group_id, country,
  count(user_pseudo_id) AS level_up_times,
  max(CAST(level AS BIGINT)) AS max_level
  FROM filled_level_up_log GROUP BY event_date, id, platform, group_id, country),
flat_level_up_m AS (
  SELECT event_date, ts, event_timestamp, event_name, user_pseudo_id, platform,
    list_filter(event_params, lambda p: p.key = 'session_id')[1].value.int_value AS session_id,
    CAST(list_filter(event_params, lambda p: p.key = 'group_id')[1].value.int_value AS VARCHAR) AS group_id,
    CAST(list_filter(event_params, lambda p: p.key = 'level')[1].value.int_value AS VARCHAR) AS level,
    app_info.id AS id, app_info.version AS version, geo.city AS city, device.mobile_brand_name AS mobile_brand_name, device.mobile_model_name AS mobile_model_name, device.language AS language, geo.country AS country
  FROM merged WHERE event_name = 'level_up'),
filled_level_up_m AS (
  SELECT event_date, ts, user_pseudo_id, id, platform, session_id, level,
    first_value(group_id IGNORE NULLS) OVER (PARTITION BY user_pseudo_id, id, platform, event_date ORDER BY ts, group_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS group_id,
    first_value(country IGNORE NULLS) OVER (PARTITION BY user_pseudo_id, id, platform, event_date ORDER BY ts, country ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS country
  FROM flat_level_up_m),
report_level_up_m AS (
  SELECT event_date, id, platform, group_id, country,
  count(user_pseudo_id) AS level_up_times,
  max(CAST(level AS BIGINT)) AS max_level
  FROM filled_level_up_m GROUP BY event_date, id, platform, group_id, country),
flat_ad_show_log AS (
  SELECT event_date, ts, event_timestamp, event_name, user_pseudo_id, platform,
    list_filter(event_params, lambda p: p.key = 'session_id')[1].value.int_value AS session_id,
    CAST(list_filter(event_params, lambda p: p.key = 'group_id')[1].value.int_value AS VARCHAR) AS group_id,
    list_filter(event_params, lambda p: p.key = 'playType')[1].value.string_value AS play_type_0,
    CAST(list_filter(event_params, lambda p: p.key = 'play_type')[1].value.int_value AS VARCHAR) AS play_type_1,
    CAST(list_filter(event_params, lambda p: p.key = 'adUnitId')[1].value.int_value AS VARCHAR) AS ad_unit_id_0,
    CAST(list_filter(event_params, lambda p: p.key = 'ad_unit_id')[1].value.int_value AS VARCHAR) AS ad_unit_id_1,
    app_info.id AS id, app_info.version AS version, geo.city AS city, device.mobile_brand_name AS mobile_brand_name, device.mobile_model_name AS mobile_model_name, device.language AS language, geo.country AS country
  FROM event_log WHERE event_name = 'ad_show'),
filled_ad_show_log AS (
  SELECT event_date, ts, user_pseudo_id, id, platform, session_id, play_type_0, play_type_1, ad_unit_id_0, ad_unit_id_1,
    first_value(group_id IGNORE NULLS) OVER (PARTITION BY user_pseudo_id, id, platform, event_date ORDER BY ts, group_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS group_id,
    first_value(country IGNORE NULLS) OVER (PARTITION BY user_pseudo_id, id, platform, event_date ORDER BY ts, country ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS country
  FROM flat_ad_show_log),
report_ad_show_log AS (
  SELECT event_date, id, platform, play_type_0, play_type_1, ad_unit_id_0, ad_unit_id_1, group_id, country,
  count(user_pseudo_id) AS ad_show_times
  FROM filled_ad_show_log GROUP BY event_date, id, platform, play_type_0, play_type_1, ad_unit_id_0, ad_unit_id_1, group_id, country),
flat_ad_show_m AS (
  SELECT event_date, ts, event_timestamp, event_name, user_pseudo_id, platform,
    list_filter(event_params, lambda p: p.key = 'session_id')[1].value.int_value AS session_id,
    CAST(list_filter(event_params, lambda p: p.key = 'group_id')[1].value.int_value AS VARCHAR) AS group_id,
    list_filter(event_params, lambda p: p.key = 'playType')[1].value.string_value AS play_type_0,
    CAST(list_filter(event_params, lambda p: p.key = 'play_type')[1].value.int_value AS VARCHAR) AS play_type_1,
    CAST(list_filter(event_params, lambda p: p.key = 'adUnitId')[1].value.int_value AS VARCHAR) AS ad_unit_id_0,
    CAST(list_filter(event_params, lambda p: p.key = 'ad_unit_id')[1].value.int_value AS VARCHAR) AS ad_unit_id_1,
    app_info.id AS id, app_info.version AS version, geo.city AS city, device.mobile_brand_name AS mobile_brand_name, device.mobile_model_name AS mobile_model_name, device.language AS language, geo.country AS country
  FROM merged WHERE event_name = 'ad_show'),
filled_ad_show_m AS (
  SELECT event_date, ts, user_pseudo_id, id, platform, session_id, play_type_0, play_type_1, ad_unit_id_0, ad_unit_id_1,
    first_value(group_id IGNORE NULLS) OVER (PARTITION BY user_pseudo_id, id, platform, event_date ORDER BY ts, group_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS group_id,
    first_value(country IGNORE NULLS) OVER (PARTITION BY user_pseudo_id, id, platform, event_date ORDER BY ts, country ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS country
  FROM flat_ad_show_m),
report_ad_show_m AS (
  SELECT event_date, id, platform, play_type_0, play_type_1, ad_unit_id_0, ad_unit_id_1, group_id, country,
  count(user_pseudo_id) AS ad_show_times
  FROM filled_ad_show_m GROUP BY event_date, id, platform, play_type_0, play_type_1, ad_unit_id_0, ad_unit_id_1, group_id, country),
flat_sign_up_log AS (
  SELECT event_date, ts, event_timestamp, event_name, user_pseudo_id, platform,
    list_filter(event_params, lambda p: p.key = 'session_id')[1].value.int_value AS session_id,
    CAST(list_filter(event_params, lambda p: p.key = 'group_id')[1].value.int_value AS VARCHAR) AS group_id_0,
    list_filter(event_params, lambda p: p.key = 'group_id')[1].value.string_value AS group_id_1,
    CAST(list_filter(event_params, lambda p: p.key = 'level')[1].value.int_value AS VARCHAR) AS level,
    list_filter(event_params, lambda p: p.key = 'method')[1].value.string_value AS method,
    app_info.id AS id, app_info.version AS version, geo.city AS city, device.mobile_brand_name AS mobile_brand_name, device.mobile_model_name AS mobile_model_name, device.language AS language, geo.country AS country
  FROM event_log WHERE event_name = 'sign_up'),
filled_sign_up_log AS (
  SELECT event_date, ts, user_pseudo_id, id, platform, session_id, level, method,
    first_value(group_id_0 IGNORE NULLS) OVER (PARTITION BY user_pseudo_id, id, platform, event_date ORDER BY ts, group_id_0 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS group_id_0,
    first_value(group_id_1 IGNORE NULLS) OVER (PARTITION BY user_pseudo_id, id, platform, event_date ORDER BY ts, group_id_1 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS group_id_1,
    first_value(country IGNORE NULLS) OVER (PARTITION BY user_pseudo_id, id, platform, event_date ORDER BY ts, country ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS country
  FROM flat_sign_up_log),
report_sign_up_log AS (
  SELECT event_date, id, platform, method, group_id_0, group_id_1, country,
  count(user_pseudo_id) AS sign_up_times,
  count(DISTINCT user_pseudo_id) AS users
  FROM filled_sign_up_log GROUP BY event_date, id, platform, method, group_id_0, group_id_1, country),
flat_sign_up_m AS (
  SELECT event_date, ts, event_timestamp, event_name, user_pseudo_id, platform,
    list_filter(event_params, lambda p: p.key = 'session_id')[1].value.int_value AS session_id,
    CAST(list_filter(event_params, lambda p: p.key = 'group_id')[1].value.int_value AS VARCHAR) AS group_id_0,
    list_filter(event_params, lambda p: p.key = 'group_id')[1].value.string_value AS group_id_1,
    CAST(list_filter(event_params, lambda p: p.key = 'level')[1].value.int_value AS VARCHAR) AS level,
    list_filter(event_params, lambda p: p.key = 'method')[1].value.string_value AS method,
    app_info.id AS id, app_info.version AS version, geo.city AS city, device.mobile_brand_name AS mobile_brand_name, device.mobile_model_name AS mobile_model_name, device.language AS language, geo.country AS country
  FROM merged WHERE event_name = 'sign_up'),
filled_sign_up_m AS (
  SELECT event_date, ts, user_pseudo_id, id, platform, session_id, level, method,
    first_value(group_id_0 IGNORE NULLS) OVER (PARTITION BY user_pseudo_id, id, platform, event_date ORDER BY ts, group_id_0 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS group_id_0,
    first_value(group_id_1 IGNORE NULLS) OVER (PARTITION BY user_pseudo_id, id, platform, event_date ORDER BY ts, group_id_1 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS group_id_1,
    first_value(country IGNORE NULLS) OVER (PARTITION BY user_pseudo_id, id, platform, event_date ORDER BY ts, country ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS country
  FROM flat_sign_up_m),
report_sign_up_m AS (
  SELECT event_date, id, platform, method, group_id_0, group_id_1, country,
  count(user_pseudo_id) AS sign_up_times,
  count(DISTINCT user_pseudo_id) AS users
  FROM filled_sign_up_m GROUP BY event_date, id, platform, method, group_id_0, group_id_1, country),
flat_screen_view_log AS (
  SELECT event_date, ts, event_timestamp, event_name, user_pseudo_id, platform,
    list_filter(event_params, lambda p: p.key = 'session_id')[1].value.int_value AS session_id,
    CAST(list_filter(event_params, lambda p: p.key = 'group_id')[1].value.int_value AS VARCHAR) AS group_id,
    list_filter(event_params, lambda p: p.key = 'screen_name')[1].value.string_value AS screen_name,
    list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS engagement_time_msec,
    app_info.id AS id, app_info.version AS version, geo.city AS city, device.mobile_brand_name AS mobile_brand_name, device.mobile_model_name AS mobile_model_name, device.language AS language, geo.country AS country
  FROM event_log WHERE event_name = 'screen_view'),
filled_screen_view_log AS (
  SELECT event_date, ts, user_pseudo_id, id, platform, session_id, screen_name, engagement_time_msec,
    first_value(group_id IGNORE NULLS) OVER (PARTITION BY user_pseudo_id, id, platform, event_date ORDER BY ts, group_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS group_id,
    first_value(country IGNORE NULLS) OVER (PARTITION BY user_pseudo_id, id, platform, event_date ORDER BY ts, country ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS country
  FROM flat_screen_view_log),
report_screen_view_log AS (
  SELECT event_date, id, platform, screen_name, group_id, country,
  count(user_pseudo_id) AS screen_view_times,
  CAST(sum(engagement_time_msec) AS BIGINT) AS engagement_ms
  FROM filled_screen_view_log GROUP BY event_date, id, platform, screen_name, group_id, country),
flat_screen_view_m AS (
  SELECT event_date, ts, event_timestamp, event_name, user_pseudo_id, platform,
    list_filter(event_params, lambda p: p.key = 'session_id')[1].value.int_value AS session_id,
    CAST(list_filter(event_params, lambda p: p.key = 'group_id')[1].value.int_value AS VARCHAR) AS group_id,
    list_filter(event_params, lambda p: p.key = 'screen_name')[1].value.string_value AS screen_name,
    list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS engagement_time_msec,
    app_info.id AS id, app_info.version AS version, geo.city AS city, device.mobile_brand_name AS mobile_brand_name, device.mobile_model_name AS mobile_model_name, device.language AS language, geo.country AS country
  FROM merged WHERE event_name = 'screen_view'),
filled_screen_view_m AS (
  SELECT event_date, ts, user_pseudo_id, id, platform, session_id, screen_name, engagement_time_msec,
    first_value(group_id IGNORE NULLS) OVER (PARTITION BY user_pseudo_id, id, platform, event_date ORDER BY ts, group_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS group_id,
    first_value(country IGNORE NULLS) OVER (PARTITION BY user_pseudo_id, id, platform, event_date ORDER BY ts, country ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS country
  FROM flat_screen_view_m),
report_screen_view_m AS (
  SELECT event_date, id, platform, screen_name, group_id, country,
  count(user_pseudo_id) AS screen_view_times,
  CAST(sum(engagement_time_msec) AS BIGINT) AS engagement_ms
  FROM filled_screen_view_m GROUP BY event_date, id, platform, screen_name, group_id, country)
SELECT e.event_name, 'raw' AS layer,
  (SELECT count(*) FROM event_log l WHERE l.event_name = e.event_name) AS rows_before,
  (SELECT count(*) FROM event_log l WHERE l.event_name = e.event_name)
    + (SELECT count(*) FROM event_batch b WHERE b.event_name = e.event_name
       AND NOT EXISTS (SELECT 1 FROM event_log l WHERE l.user_pseudo_id = b.user_pseudo_id AND l.app_info.id = b.app_info.id AND l.platform = b.platform AND l.event_name = b.event_name AND l.event_timestamp = b.event_timestamp)) AS rows_after
FROM (SELECT DISTINCT event_name FROM param_catalog) e
WHERE e.event_name NOT IN (SELECT name FROM loader_spec WHERE setting = 'excluded_events')
UNION ALL
SELECT 'purchase', 'report', (SELECT count(*) FROM report_purchase_log), (SELECT count(*) FROM report_purchase_m)
UNION ALL
SELECT 'level_up', 'report', (SELECT count(*) FROM report_level_up_log), (SELECT count(*) FROM report_level_up_m)
UNION ALL
SELECT 'ad_show', 'report', (SELECT count(*) FROM report_ad_show_log), (SELECT count(*) FROM report_ad_show_m)
UNION ALL
SELECT 'sign_up', 'report', (SELECT count(*) FROM report_sign_up_log), (SELECT count(*) FROM report_sign_up_m)
UNION ALL
SELECT 'screen_view', 'report', (SELECT count(*) FROM report_screen_view_log), (SELECT count(*) FROM report_screen_view_m)
