-- Per report event, the dates the delivery adds rows to.
SELECT b.event_name, b.event_date, count(*) AS inserted_rows FROM event_batch b
WHERE b.event_name IN (SELECT coalesce(event_name, name) FROM loader_spec WHERE setting = 'report_events')
  AND NOT EXISTS (SELECT 1 FROM event_log l WHERE l.user_pseudo_id = b.user_pseudo_id AND l.app_info.id = b.app_info.id AND l.platform = b.platform AND l.event_name = b.event_name AND l.event_timestamp = b.event_timestamp)
GROUP BY b.event_name, b.event_date
