-- Every event, key and slot the log actually sends, with entry counts.
WITH e AS (SELECT event_name, unnest(event_params) AS p FROM event_log),
s AS (
  SELECT event_name, p.key AS key, 'string_value' AS value_type FROM e WHERE p.value.string_value IS NOT NULL
  UNION ALL
  SELECT event_name, p.key, 'int_value' FROM e WHERE p.value.int_value IS NOT NULL
  UNION ALL
  SELECT event_name, p.key, 'double_value' FROM e WHERE p.value.double_value IS NOT NULL)
SELECT event_name, key, value_type, count(*) AS entries FROM s GROUP BY event_name, key, value_type
