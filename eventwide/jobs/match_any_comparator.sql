-- Delivered rows that some logged row matches by user and time, by comparing all pairs.
WITH b AS (SELECT user_pseudo_id AS u, event_timestamp AS t, count(*) AS n FROM event_batch GROUP BY ALL),
l AS (SELECT DISTINCT user_pseudo_id AS u, event_timestamp AS t FROM event_log),
hits AS (
  SELECT b.u, b.t, b.n, [
    bool_or(l.u = b.u AND l.t = b.t),
    bool_or(l.u = b.u OR l.t = b.t),
    bool_or(l.u <> b.u AND l.t <> b.t),
    bool_or(l.u <> b.u OR l.t <> b.t),
    bool_or(l.u < b.u AND l.t < b.t),
    bool_or(l.u < b.u OR l.t < b.t),
    bool_or(l.u <= b.u AND l.t <= b.t),
    bool_or(l.u <= b.u OR l.t <= b.t),
    bool_or(l.u > b.u AND l.t > b.t),
    bool_or(l.u > b.u OR l.t > b.t),
    bool_or(l.u >= b.u AND l.t >= b.t),
    bool_or(l.u >= b.u OR l.t >= b.t)] AS hit
  FROM b CROSS JOIN l GROUP BY b.u, b.t, b.n),
cases AS (SELECT i, ['=', '<>', '<', '<=', '>', '>='][(i + 1) // 2] AS comp, if(i % 2 = 1, 'and', 'or') AS join_str
  FROM range(1, 13) r(i))
SELECT comp, join_str,
  CAST(sum(if(coalesce(hit[i], false), n, 0)) AS BIGINT) AS matched,
  CAST(sum(if(coalesce(hit[i], false), 0, n)) AS BIGINT) AS unmatched
FROM cases CROSS JOIN hits GROUP BY comp, join_str
