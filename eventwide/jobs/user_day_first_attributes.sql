-- Per event type and user-day: rows and first known group and country.
WITH r AS (
  SELECT event_name, user_pseudo_id, app_info.id AS id, platform, event_date, ts,
    list_filter(event_params, lambda p: p.key = 'group_id')[1].value.int_value AS group_id,
    geo.country AS country
  FROM event_log),
w AS (
  SELECT *,
    first_value(group_id IGNORE NULLS) OVER (PARTITION BY event_name, user_pseudo_id, id, platform, event_date ORDER BY ts, group_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS fill_group_id,
    first_value(country IGNORE NULLS) OVER (PARTITION BY event_name, user_pseudo_id, id, platform, event_date ORDER BY ts, country
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS fill_country
  FROM r)
SELECT event_name, user_pseudo_id, id, platform, event_date, count(*) AS rows, min(fill_group_id) AS first_group_id, min(fill_country) AS first_country
FROM w GROUP BY event_name, user_pseudo_id, id, platform, event_date
