SELECT row_number() OVER (ORDER BY tx_timestamp DESC, transaction_id) AS row_no, * EXCLUDE (city, is_fraud)
FROM card_transactions
WHERE is_fraud
