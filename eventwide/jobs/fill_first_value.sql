-- Screen views with the first known country of their user-day.
WITH r AS (
  SELECT event_date, app_info.id AS id, platform, user_pseudo_id, ts, geo.country AS country
  FROM event_log WHERE event_name = 'screen_view')
SELECT event_date, id, platform, user_pseudo_id, ts,
  first_value(country IGNORE NULLS) OVER (PARTITION BY user_pseudo_id, id, platform, event_date ORDER BY ts, country
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS country
FROM r
