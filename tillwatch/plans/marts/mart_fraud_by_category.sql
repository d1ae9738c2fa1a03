SELECT category, count(*) AS total_transactions, count(*) FILTER (is_fraud) AS fraud_count,
    sum(amount)::DECIMAL(14, 2) AS total_amount, sum(if(is_fraud, amount, 0))::DECIMAL(14, 2) AS fraud_amount,
    (((sum(amount) * 200)::BIGINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(10, 2) AS avg_amount,
    ((20000 * fraud_count + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5, 2) AS fraud_rate_pct
FROM card_transactions
GROUP BY category
