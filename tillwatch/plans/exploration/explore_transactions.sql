WITH figures AS (
    SELECT transaction_id, amount, merchant, country, is_fraud,
        count(*) OVER () AS total_transactions, count(*) FILTER (is_fraud) OVER () AS fraud_count
    FROM card_transactions
), samples AS (
    SELECT 'all' AS sample_name, * FROM figures UNION ALL SELECT 'fraud', * FROM figures WHERE is_fraud
)
SELECT sample_name, (row_number() OVER (PARTITION BY sample_name ORDER BY transaction_id))::INT AS row_no,
    * EXCLUDE (sample_name, is_fraud),
    ((20000 * fraud_count + total_transactions) // (2 * total_transactions) * 0.01)::DECIMAL(5, 2) AS fraud_pct
FROM samples
QUALIFY row_no <= 5
