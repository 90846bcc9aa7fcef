-- Rows of each event and date before the default load, with its Android rows only, and in the end.
WITH events AS (
  SELECT DISTINCT event_name FROM param_catalog
  WHERE event_name NOT IN (SELECT name FROM loader_spec WHERE setting = 'excluded_events')),
inserted AS (
  SELECT b.event_name, b.event_date, b.platform FROM event_batch b
  WHERE NOT EXISTS (SELECT 1 FROM event_log l WHERE l.user_pseudo_id = b.user_pseudo_id AND l.app_info.id = b.app_info.id AND l.platform = b.platform AND l.event_name = b.event_name AND l.event_timestamp = b.event_timestamp)),
parts AS (
  SELECT event_name, event_date, 1 AS before, 1 AS stop FROM event_log
  UNION ALL SELECT event_name, event_date, 0, if(platform = 'ANDROID', 1, 0) FROM inserted)
SELECT event_name, event_date, CAST(sum(before) AS BIGINT) AS rows_before, CAST(sum(stop) AS BIGINT) AS rows_at_stop, count(*) AS rows_after
FROM parts JOIN events USING (event_name) GROUP BY event_name, event_date
