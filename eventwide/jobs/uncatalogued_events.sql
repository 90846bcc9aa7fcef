-- Event types in the log that the catalog lacks.
SELECT event_name, count(*) AS rows, min(event_date) AS first_date, max(event_date) AS last_date
FROM event_log WHERE event_name NOT IN (SELECT event_name FROM param_catalog)
GROUP BY event_name
