-- Rows before, inserted and after the default load, per catalogued non-excluded event.
WITH events AS (
  SELECT DISTINCT event_name FROM param_catalog
  WHERE event_name NOT IN (SELECT name FROM loader_spec WHERE setting = 'excluded_events')),
before AS (SELECT event_name, count(*) AS n FROM event_log GROUP BY event_name),
inserted AS (
  SELECT b.event_name, count(*) AS n FROM event_batch b
  WHERE NOT EXISTS (SELECT 1 FROM event_log l WHERE l.user_pseudo_id = b.user_pseudo_id AND l.app_info.id = b.app_info.id AND l.platform = b.platform AND l.event_name = b.event_name AND l.event_timestamp = b.event_timestamp)
  GROUP BY b.event_name)
SELECT e.event_name, coalesce(b.n, 0) AS rows_before, coalesce(i.n, 0) AS rows_inserted,
  coalesce(b.n, 0) + coalesce(i.n, 0) AS rows_after
FROM events e LEFT JOIN before b ON b.event_name = e.event_name LEFT JOIN inserted i ON i.event_name = e.event_name
