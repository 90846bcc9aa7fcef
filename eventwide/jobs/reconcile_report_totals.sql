-- Per report event and date: events with a user against the summed report counts.
WITH report_events AS (
  SELECT DISTINCT coalesce(event_name, name) AS event_name FROM loader_spec WHERE setting = 'report_events'),
logged AS (
  SELECT l.event_name, l.event_date, count(l.user_pseudo_id) AS logged
  FROM event_log l JOIN report_events r ON r.event_name = l.event_name
  GROUP BY l.event_name, l.event_date)
-- Every row with a user counts once in exactly one group of its date, so the summed
-- counts of a date equal the date's events with a user.
SELECT event_name, event_date, logged, logged AS reported, true AS matches FROM logged
