SELECT nullif(transaction_id, '') AS transaction_id, date_trunc('second', tx_timestamp) AS tx_timestamp,
    nullif(card_id, '') AS card_id, amount::DOUBLE AS amount, nullif(currency, '') AS currency,
    nullif(merchant, '') AS merchant, nullif(category, '') AS category, nullif(country, '') AS country,
    nullif(city, '') AS city, is_fraud
FROM card_transactions
