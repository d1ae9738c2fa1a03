SELECT DISTINCT * EXCLUDE (message_id, received_at) FROM timely_messages
