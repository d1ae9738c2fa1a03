SELECT merchant, category, count(*) AS fraud_count, sum(amount)::DECIMAL(14, 2) AS fraud_amount,
    (((sum(amount) * 200)::BIGINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(10, 2) AS avg_fraud_amount
FROM card_transactions
WHERE is_fraud
GROUP BY merchant, category
ORDER BY fraud_count DESC, merchant, category
LIMIT 20
