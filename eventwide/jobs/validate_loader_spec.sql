-- Settings and measures entries that would make a job fail or misbehave.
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
known AS (SELECT DISTINCT event_name FROM param_catalog),
report_entries AS (
  SELECT entry_id, CASE WHEN setting = 'report_events' THEN coalesce(event_name, name) ELSE event_name END AS ev
  FROM loader_spec WHERE setting IN ('report_events', 'report_pop')),
fill_prefixes AS (SELECT name AS prefix FROM loader_spec WHERE setting = 'fill_columns'),
non_dim AS (SELECT translate(regexp_replace(name, '([A-Z])', '_\1', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS col FROM loader_spec WHERE setting = 'non_dimension_params'),
pops AS (SELECT event_name, translate(regexp_replace(name, '([A-Z])', '_\1', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS col FROM loader_spec WHERE setting = 'report_pop'),
measure_only AS (SELECT name FROM loader_spec WHERE setting = 'measure_only_columns'),
report_cols AS (SELECT name FROM loader_spec WHERE setting = 'report_columns'),
measure_events AS (SELECT DISTINCT event_name FROM report_measures),
params AS (
  SELECT c.event_name, c.column_name FROM column_manifest c JOIN measure_events m ON m.event_name = c.event_name),
filled AS (
  SELECT event_name, column_name AS col FROM params p
  WHERE EXISTS (SELECT 1 FROM fill_prefixes f WHERE starts_with(p.column_name, f.prefix))
  UNION
  SELECT e.event_name, f.prefix FROM measure_events e, fill_prefixes f
  WHERE NOT EXISTS (SELECT 1 FROM params p WHERE p.event_name = e.event_name AND starts_with(p.column_name, f.prefix))),
dims AS (
  SELECT e.event_name, r.name AS col FROM measure_events e, report_cols r
  UNION
  SELECT p.event_name, p.column_name FROM params p
  WHERE NOT EXISTS (SELECT 1 FROM fill_prefixes f WHERE starts_with(p.column_name, f.prefix))
    AND p.column_name NOT IN (SELECT col FROM non_dim)
    AND NOT EXISTS (SELECT 1 FROM pops o WHERE o.event_name = p.event_name AND o.col = p.column_name)
  UNION
  SELECT event_name, col FROM filled),
dimensions AS (SELECT * FROM dims WHERE col NOT IN (SELECT name FROM measure_only)),
names AS (SELECT measure_id, event_name, coalesce(agg_column, "column") AS name FROM report_measures)
SELECT 'loader_spec' AS source, entry_id AS entry, 'unknown_setting' AS problem FROM loader_spec
WHERE setting NOT IN ('allowed_params', 'pinned_params', 'ignored_params', 'param_types', 'excluded_events',
  'leading_columns', 'context_paths', 'report_columns', 'fill_columns', 'non_dimension_params',
  'measure_only_columns', 'report_events', 'report_pop')
UNION ALL
SELECT 'loader_spec', entry_id, 'bad_slot' FROM loader_spec
WHERE setting = 'pinned_params' AND (slot IS NULL OR slot NOT IN ('string_value', 'int_value', 'double_value'))
UNION ALL
SELECT 'loader_spec', entry_id, 'unknown_event' FROM report_entries r
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.event_name IS NOT DISTINCT FROM r.ev)
UNION ALL
SELECT 'report_measures', measure_id, 'unknown_event' FROM report_measures m
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.event_name IS NOT DISTINCT FROM m.event_name)
UNION ALL
SELECT 'report_measures', n.measure_id, 'name_clash' FROM names n
WHERE n.name = n.event_name || '_times'
  OR EXISTS (SELECT 1 FROM dimensions d WHERE d.event_name = n.event_name AND d.col = n.name)
  OR EXISTS (SELECT 1 FROM names o WHERE o.event_name = n.event_name AND o.name = n.name AND o.measure_id <> n.measure_id)
