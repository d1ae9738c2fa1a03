SELECT hour(tx_timestamp)::INT AS hour_of_day, count(*) AS total_transactions, count(*) FILTER (is_fraud) AS fraud_count,
    ((20000 * fraud_count + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5, 2) AS fraud_rate_pct
FROM card_transactions
GROUP BY hour_of_day
