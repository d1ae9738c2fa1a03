SELECT country, count(*) AS total_transactions, count(*) FILTER (is_fraud) AS fraud_count,
    sum(amount)::DECIMAL(14, 2) AS total_amount,
    ((20000 * fraud_count + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5, 2) AS fraud_rate_pct
FROM card_transactions
GROUP BY country
