-- Daily rows, rows with a user and distinct users per event, app and platform.
SELECT event_date, event_name, app_info.id AS id, platform, count(*) AS rows,
  count(user_pseudo_id) AS events, count(DISTINCT user_pseudo_id) AS users
FROM event_log GROUP BY event_date, event_name, app_info.id, platform
