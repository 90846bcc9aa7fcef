-- Per event date: rows, rows received over 24 hours late, and the largest delay.
SELECT event_date, count(*) AS rows,
  count(*) FILTER (WHERE date_diff('microsecond', ts, received_at) > 86400000000) AS late_rows,
  CAST(floor(max(date_diff('microsecond', ts, received_at)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM event_log GROUP BY event_date
