SELECT transaction_id, country, category, amount::DOUBLE AS amount, ln(1 + amount::DOUBLE) AS log_amount,
    hour(tx_timestamp)::INT AS hour, (isodow(tx_timestamp) - 1)::INT AS day_of_week,
    (hour(tx_timestamp) BETWEEN 1 AND 5)::INT AS is_night, is_fraud::INT AS label,
    tx_timestamp < TIMESTAMP '2025-04-07' AS is_training
FROM card_transactions
