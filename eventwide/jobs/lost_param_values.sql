-- Values turned into NULL because they arrive in another slot than the one read.
WITH catalog_latest AS (
  SELECT event_name, key, arg_max(value_type, line_no) AS value_type
  FROM param_catalog GROUP BY event_name, key),
allow_list AS (
  SELECT name AS key, max(position) AS allow_rank
  FROM loader_spec WHERE setting = 'allowed_params' GROUP BY name),
pin_list AS (
  SELECT name AS key, slot AS value_type, max(position) AS pin_rank
  FROM loader_spec WHERE setting = 'pinned_params' GROUP BY name, slot),
catalog_events AS (SELECT DISTINCT event_name FROM param_catalog),
selected AS (
  SELECT c.event_name, c.key, c.value_type, a.allow_rank
  FROM catalog_latest c JOIN allow_list a ON a.key = c.key),
ordered AS (
  SELECT e.event_name, p.key, p.value_type, 0 AS grp, -p.pin_rank AS rnk
  FROM catalog_events e CROSS JOIN pin_list p
  UNION ALL
  SELECT s.event_name, s.key, s.value_type, 1 AS grp, s.allow_rank AS rnk
  FROM selected s
  WHERE NOT EXISTS (SELECT 1 FROM pin_list p WHERE p.key = s.key AND p.value_type = s.value_type)),
positioned AS (
  SELECT event_name, key, value_type,
    CAST(row_number() OVER (PARTITION BY event_name ORDER BY grp, rnk) - 1 AS INTEGER) AS position,
    translate(regexp_replace(key, '([A-Z])', '_\1', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS base_name
  FROM ordered),
type_overrides AS (
  SELECT name AS key, max(CASE lower(trim(type_name))
      WHEN 'int64' THEN 'bigint' WHEN 'int32' THEN 'int' WHEN 'float64' THEN 'double'
      WHEN 'float32' THEN 'float' WHEN 'bool' THEN 'boolean' WHEN 'bytes' THEN 'binary'
      WHEN 'datetime' THEN 'timestamp_ntz' WHEN 'numeric' THEN 'decimal(38,9)'
      ELSE trim(type_name) END) AS column_type
  FROM loader_spec WHERE setting = 'param_types' GROUP BY name),
column_manifest AS (
  SELECT p.event_name, p.position, p.key, p.value_type,
    CASE WHEN count(*) OVER (PARTITION BY p.event_name, p.base_name) > 1
      THEN p.base_name || '_' || CAST(row_number() OVER (PARTITION BY p.event_name, p.base_name ORDER BY p.position) - 1 AS VARCHAR)
      ELSE p.base_name END AS column_name,
    coalesce(t.column_type, 'string') AS column_type
  FROM positioned p LEFT JOIN type_overrides t ON t.key = p.key),
e AS (SELECT event_name, unnest(event_params) AS p FROM event_log),
j AS (
  SELECT e.event_name, m.column_name, m.value_type AS read_slot, e.p
  FROM e JOIN column_manifest m ON m.event_name = e.event_name AND m.key = e.p.key),
lost AS (
  SELECT * FROM j WHERE CASE read_slot
    WHEN 'string_value' THEN p.value.string_value IS NULL
    WHEN 'int_value' THEN p.value.int_value IS NULL
    ELSE p.value.double_value IS NULL END),
sent AS (
  SELECT event_name, column_name, read_slot, 'string_value' AS sent_slot FROM lost WHERE p.value.string_value IS NOT NULL
  UNION ALL SELECT event_name, column_name, read_slot, 'int_value' FROM lost WHERE p.value.int_value IS NOT NULL
  UNION ALL SELECT event_name, column_name, read_slot, 'double_value' FROM lost WHERE p.value.double_value IS NOT NULL)
SELECT event_name, column_name, sent_slot, read_slot, count(*) AS entries
FROM sent WHERE sent_slot <> read_slot
GROUP BY event_name, column_name, sent_slot, read_slot
