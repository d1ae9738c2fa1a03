WITH training AS (
    SELECT * FROM card_transactions WHERE tx_timestamp < TIMESTAMP '2025-04-07'
), risky AS (
    SELECT country FROM training GROUP BY country ORDER BY count(*) FILTER (is_fraud) / count(*) DESC, country LIMIT 5
), usual AS (
    SELECT category, sum(amount) AS total, count(*) AS n FROM training WHERE NOT is_fraud GROUP BY category
), flagged AS (
    SELECT hour(tx_timestamp) BETWEEN 1 AND 5 AS is_night, country IN (FROM risky) AS risky_country,
        coalesce(amount * n > 3 * total, false) AS high_amount, is_fraud
    FROM card_transactions LEFT JOIN usual USING (category)
    WHERE tx_timestamp >= TIMESTAMP '2025-04-07'
)
SELECT is_night, risky_country, high_amount, count(*) AS tx_count, count(*) FILTER (is_fraud) AS fraud_count,
    fraud_count / tx_count AS fraud_rate,
    fraud_count / nullif((SELECT count(*) FROM flagged WHERE is_fraud), 0) AS share_of_frauds
FROM flagged
GROUP BY is_night, risky_country, high_amount
