-- The twenty largest user-days over all event types.
WITH c AS (
  SELECT event_name, user_pseudo_id, app_info.id AS id, platform, event_date, count(*) AS rows
  FROM event_log GROUP BY event_name, user_pseudo_id, app_info.id, platform, event_date)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, event_name NULLS FIRST, user_pseudo_id NULLS FIRST,
    id NULLS FIRST, platform NULLS FIRST, event_date NULLS FIRST) AS INTEGER) AS rank,
  event_name, user_pseudo_id, id, platform, event_date, rows
FROM c ORDER BY rank LIMIT 20
