-- The daily purchase report with first-value attribution per user-day.
WITH flat_log AS (
  SELECT event_date, ts, event_timestamp, event_name, user_pseudo_id, platform,
    list_filter(event_params, lambda p: p.key = 'session_id')[1].value.int_value AS session_id,
    CAST(list_filter(event_params, lambda p: p.key = 'group_id')[1].value.int_value AS VARCHAR) AS group_id,
    list_filter(event_params, lambda p: p.key = 'priceCents')[1].value.int_value AS price_cents,
    list_filter(event_params, lambda p: p.key = 'amount')[1].value.double_value AS amount,
    list_filter(event_params, lambda p: p.key = 'currency')[1].value.string_value AS currency,
    app_info.id AS id, app_info.version AS version, geo.city AS city, device.mobile_brand_name AS mobile_brand_name, device.mobile_model_name AS mobile_model_name, device.language AS language, geo.country AS country
  FROM event_log WHERE event_name = 'purchase'),
filled_log AS (
  SELECT event_date, ts, user_pseudo_id, id, platform, session_id, price_cents, amount, currency,
    first_value(group_id IGNORE NULLS) OVER (PARTITION BY user_pseudo_id, id, platform, event_date ORDER BY ts, group_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS group_id,
    first_value(country IGNORE NULLS) OVER (PARTITION BY user_pseudo_id, id, platform, event_date ORDER BY ts, country ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS country
  FROM flat_log),
report_log AS (
  SELECT event_date, id, platform, currency, group_id, country,
  count(user_pseudo_id) AS purchase_times,
  CAST(sum(price_cents) AS BIGINT) AS revenue_cents,
  count(DISTINCT user_pseudo_id) AS users,
  avg(amount) AS avg_amount
  FROM filled_log GROUP BY event_date, id, platform, currency, group_id, country)
SELECT * FROM report_log
