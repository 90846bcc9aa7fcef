-- Rows whose own group or country differs from, or is filled by, the first known value.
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
SELECT event_name, event_date, count(*) AS rows,
  count(*) FILTER (WHERE country IS NOT NULL AND country <> fill_country) AS country_changed,
  count(*) FILTER (WHERE group_id IS NOT NULL AND group_id <> fill_group_id) AS group_changed,
  count(*) FILTER (WHERE country IS NULL AND fill_country IS NOT NULL) AS country_filled
FROM w GROUP BY event_name, event_date
