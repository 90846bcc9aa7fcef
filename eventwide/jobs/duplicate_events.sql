-- Event identities held by two or more rows, with copies and distinct rows.
WITH ids AS (
  SELECT user_pseudo_id, app_info.id AS id, platform, event_name, event_timestamp, count(*) AS copies
  FROM event_log GROUP BY ALL HAVING count(*) > 1),
distinct_rows AS (
  SELECT user_pseudo_id, app_info.id AS id, platform, event_name, event_timestamp, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM event_log) GROUP BY ALL)
SELECT i.user_pseudo_id, i.id, i.platform, i.event_name, i.event_timestamp, i.copies, d.distinct_rows
FROM ids i JOIN distinct_rows d
  ON d.user_pseudo_id IS NOT DISTINCT FROM i.user_pseudo_id AND d.id IS NOT DISTINCT FROM i.id
  AND d.platform IS NOT DISTINCT FROM i.platform AND d.event_name IS NOT DISTINCT FROM i.event_name
  AND d.event_timestamp IS NOT DISTINCT FROM i.event_timestamp
