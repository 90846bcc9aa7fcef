-- Delivered rows with a NULL identity column, per event and date.
SELECT event_name, event_date, count(*) AS rows, count(*) FILTER (WHERE user_pseudo_id IS NULL) AS no_user
FROM event_batch
WHERE user_pseudo_id IS NULL OR app_info.id IS NULL OR platform IS NULL OR event_name IS NULL OR event_timestamp IS NULL
GROUP BY event_name, event_date
