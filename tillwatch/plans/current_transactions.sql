-- The history as corrected and extended by the feed.
SELECT * FROM card_transactions WHERE transaction_id NOT IN (SELECT transaction_id FROM latest_messages)
UNION ALL
SELECT * EXCLUDE (message_id, received_at) FROM latest_messages
