WITH weekly AS (
    SELECT date_trunc('week', tx_timestamp)::DATE AS week_start, category, merchant, count(*) AS total_transactions,
        count(*) FILTER (is_fraud) AS fraud_count, (sum(amount) FILTER (is_fraud))::DECIMAL(22, 2) AS fraud_amount
    FROM card_transactions GROUP BY ALL
)
SELECT w.week_start, w.category, w.merchant,
    (row_number() OVER (PARTITION BY w.week_start, w.category ORDER BY w.fraud_count DESC, w.merchant))::INT AS rank_no,
    w.total_transactions, w.fraud_count, w.fraud_amount, coalesce(p.fraud_count, 0) AS previous_fraud_count
FROM weekly w LEFT JOIN weekly p ON p.week_start = w.week_start - 7 AND p.category = w.category AND p.merchant = w.merchant
WHERE w.fraud_count > 0
QUALIFY rank_no <= 20
