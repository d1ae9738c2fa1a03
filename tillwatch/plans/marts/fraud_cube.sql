SELECT category, country, hour(tx_timestamp)::INT AS hour_of_day,
    count(*) AS total_transactions, count(*) FILTER (is_fraud) AS fraud_count,
    sum(amount)::DECIMAL(22, 2) AS total_amount, sum(if(is_fraud, amount, 0))::DECIMAL(22, 2) AS fraud_amount,
    count(DISTINCT card_id) FILTER (is_fraud) AS fraud_cards,
    ((20000 * fraud_count + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5, 2) AS fraud_rate_pct
FROM card_transactions
GROUP BY CUBE (category, country, hour_of_day)
HAVING count(*) > 0
