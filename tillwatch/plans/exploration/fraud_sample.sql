SELECT (row_number() OVER (ORDER BY transaction_id))::INT AS row_no, transaction_id, amount, merchant, country
FROM card_transactions
WHERE is_fraud
QUALIFY row_no <= 5
