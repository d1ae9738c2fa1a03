SELECT count(*) AS total_transactions, count(*) FILTER (is_fraud) AS fraud_count,
    ((20000 * fraud_count + count(*)) // (2 * nullif(count(*), 0)) * 0.01)::DECIMAL(5, 2) AS fraud_pct
FROM card_transactions
