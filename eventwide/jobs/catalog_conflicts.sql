-- Catalog keys listed more than once for an event, and the slot read.
SELECT event_name, key, count(*) AS lines, count(DISTINCT value_type) AS slots,
  arg_max(value_type, line_no) AS chosen_slot
FROM param_catalog GROUP BY event_name, key HAVING count(*) >= 2
