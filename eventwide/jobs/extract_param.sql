-- The integer group_id of every event; NULL when absent or sent in another slot.
SELECT event_name, event_timestamp, user_pseudo_id,
  list_filter(event_params, lambda p: p.key = 'group_id')[1].value.int_value AS group_id
FROM event_log
