-- Delivered rows whose event identity the log does not hold.
SELECT * FROM event_batch b WHERE NOT EXISTS (SELECT 1 FROM event_log l WHERE l.user_pseudo_id = b.user_pseudo_id AND l.app_info.id = b.app_info.id AND l.platform = b.platform AND l.event_name = b.event_name AND l.event_timestamp = b.event_timestamp)
