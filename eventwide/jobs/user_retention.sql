-- Users of each app active some days after the date on which they were first seen.
WITH days AS (
  SELECT DISTINCT app_info.id AS id, user_pseudo_id AS u, event_date AS d FROM (FROM event_log UNION ALL BY NAME FROM event_batch)
  WHERE user_pseudo_id IS NOT NULL),
first AS (SELECT id, u, min(d) AS c FROM days GROUP BY id, u),
sizes AS (SELECT id, c, count(*) AS n FROM first GROUP BY id, c)
SELECT f.id, f.c AS cohort_date, CAST(d.d - f.c AS INTEGER) AS days_after, count(*) AS users, any_value(s.n) AS cohort_users
FROM days d JOIN first f ON f.id IS NOT DISTINCT FROM d.id AND f.u = d.u JOIN sizes s ON s.id IS NOT DISTINCT FROM f.id AND s.c = f.c
GROUP BY f.id, f.c, d.d
