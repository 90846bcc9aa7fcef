-- The column name of each catalogued key before collisions are suffixed.
SELECT key, translate(regexp_replace(key, '([A-Z])', '_\1', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS column_name FROM (SELECT DISTINCT key FROM param_catalog)
