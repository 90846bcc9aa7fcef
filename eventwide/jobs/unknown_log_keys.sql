-- Keys in the log that the catalog does not list for the event, with row counts.
WITH k AS (
  SELECT event_name, unnest(list_distinct(list_transform(event_params, lambda p: p.key))) AS key
  FROM event_log)
SELECT event_name, key, count(*) AS rows FROM k
WHERE NOT EXISTS (SELECT 1 FROM param_catalog c WHERE c.event_name = k.event_name AND c.key = k.key)
GROUP BY event_name, key
