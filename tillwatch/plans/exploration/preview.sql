SELECT (row_number() OVER (ORDER BY tx_timestamp, transaction_id))::INT AS row_no, *
FROM (SELECT * FROM card_transactions ORDER BY tx_timestamp, transaction_id LIMIT 5)
