-- Exact daily distinct users per app and platform.
SELECT event_date, app_info.id AS id, platform, count(DISTINCT user_pseudo_id) AS users
FROM event_log GROUP BY event_date, app_info.id, platform
