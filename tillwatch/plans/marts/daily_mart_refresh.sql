SELECT tx_timestamp::DATE AS tx_date, category, count(*) AS total_transactions, count(*) FILTER (is_fraud) AS fraud_count,
    sum(amount)::DECIMAL(22, 2) AS total_amount, sum(if(is_fraud, amount, 0))::DECIMAL(22, 2) AS fraud_amount,
    ((20000 * fraud_count + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5, 2) AS fraud_rate_pct
FROM current_transactions
GROUP BY tx_date, category
