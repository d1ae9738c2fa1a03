SELECT window_start, category, count(*) AS total_transactions, count(*) FILTER (is_fraud) AS fraud_count,
    ((20000 * fraud_count + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5, 2) AS fraud_rate_pct
FROM (
    SELECT date_trunc('hour', tx_timestamp) AS window_start, category, transaction_id, bool_or(is_fraud) AS is_fraud
    FROM timely_messages GROUP BY ALL
)
GROUP BY window_start, category
