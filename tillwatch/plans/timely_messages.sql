SELECT * FROM valid_messages
WHERE received_at BETWEEN tx_timestamp AND tx_timestamp + INTERVAL 24 HOUR
