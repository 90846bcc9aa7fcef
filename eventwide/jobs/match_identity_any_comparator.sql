-- Delivered rows of each event type that some logged row matches on its identity, by comparing all pairs.
WITH b AS (SELECT user_pseudo_id AS u, app_info.id AS i, platform AS p, event_name AS e, event_timestamp AS t, count(*) AS n
  FROM event_batch GROUP BY ALL),
l AS (SELECT DISTINCT user_pseudo_id AS u, app_info.id AS i, platform AS p, event_name AS e, event_timestamp AS t FROM event_log),
hits AS (
  SELECT b.u, b.i, b.p, b.e, b.t, b.n, [
    bool_or(l.u = b.u AND l.i = b.i AND l.p = b.p AND l.e = b.e AND l.t = b.t),
    bool_or(l.u = b.u OR l.i = b.i OR l.p = b.p OR l.e = b.e OR l.t = b.t),
    bool_or(l.u <> b.u AND l.i <> b.i AND l.p <> b.p AND l.e <> b.e AND l.t <> b.t),
    bool_or(l.u <> b.u OR l.i <> b.i OR l.p <> b.p OR l.e <> b.e OR l.t <> b.t),
    bool_or(l.u < b.u AND l.i < b.i AND l.p < b.p AND l.e < b.e AND l.t < b.t),
    bool_or(l.u < b.u OR l.i < b.i OR l.p < b.p OR l.e < b.e OR l.t < b.t),
    bool_or(l.u <= b.u AND l.i <= b.i AND l.p <= b.p AND l.e <= b.e AND l.t <= b.t),
    bool_or(l.u <= b.u OR l.i <= b.i OR l.p <= b.p OR l.e <= b.e OR l.t <= b.t),
    bool_or(l.u > b.u AND l.i > b.i AND l.p > b.p AND l.e > b.e AND l.t > b.t),
    bool_or(l.u > b.u OR l.i > b.i OR l.p > b.p OR l.e > b.e OR l.t > b.t),
    bool_or(l.u >= b.u AND l.i >= b.i AND l.p >= b.p AND l.e >= b.e AND l.t >= b.t),
    bool_or(l.u >= b.u OR l.i >= b.i OR l.p >= b.p OR l.e >= b.e OR l.t >= b.t)] AS hit
  FROM b CROSS JOIN l GROUP BY ALL),
cases AS (SELECT k, ['=', '<>', '<', '<=', '>', '>='][(k + 1) // 2] AS comp, if(k % 2 = 1, 'and', 'or') AS join_str
  FROM range(1, 13) r(k))
SELECT comp, join_str, e AS event_name,
  CAST(sum(if(coalesce(hit[k], false), n, 0)) AS BIGINT) AS matched,
  CAST(sum(if(coalesce(hit[k], false), 0, n)) AS BIGINT) AS unmatched
FROM cases CROSS JOIN hits GROUP BY comp, join_str, e
