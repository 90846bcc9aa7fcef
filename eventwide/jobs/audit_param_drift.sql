-- Catalogued keys that the settings neither allow nor ignore.
SELECT DISTINCT key FROM param_catalog
WHERE key NOT IN (SELECT name FROM loader_spec WHERE setting IN ('allowed_params', 'ignored_params'))
