-- The newest valid message on each transaction.
SELECT * FROM valid_messages
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY message_id DESC) = 1
