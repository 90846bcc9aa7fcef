-- Each ad click with the latest impression of its user, app and platform that isn't later.
WITH shows AS (
  SELECT ts, user_pseudo_id AS u, app_info.id AS i, platform AS p,
    CAST(list_filter(event_params, lambda p: p.key = 'adUnitId')[1].value.int_value AS VARCHAR) AS a,
    CAST(list_filter(event_params, lambda p: p.key = 'ad_unit_id')[1].value.int_value AS VARCHAR) AS b
  FROM event_log WHERE event_name = 'ad_show'),
clicks AS (SELECT row_number() OVER () AS n, event_date, ts, user_pseudo_id, app_info.id AS id, platform FROM event_log WHERE event_name = 'ad_click'),
pairs AS (
  SELECT c.*, s.ts AS show_ts, s.a AS show_ad_unit_id_0, s.b AS show_ad_unit_id_1,
    row_number() OVER (PARTITION BY n ORDER BY s.ts DESC NULLS LAST, s.a NULLS LAST, s.b NULLS LAST) AS k
  FROM clicks c LEFT JOIN shows s ON s.u = c.user_pseudo_id AND s.i = c.id AND s.p = c.platform AND s.ts <= c.ts)
SELECT event_date, ts, user_pseudo_id, id, platform, show_ts, show_ad_unit_id_0, show_ad_unit_id_1 FROM pairs WHERE k = 1
