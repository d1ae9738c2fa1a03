WITH spending AS (
    SELECT card_id, count(*) AS n, sum(amount) AS total, count(*) FILTER (is_fraud) AS frauds,
        sum(amount) FILTER (is_fraud) AS fraud_total,
        min(tx_timestamp) FILTER (is_fraud) AS first_fraud, max(tx_timestamp) FILTER (is_fraud) AS last_fraud
    FROM card_transactions GROUP BY ALL
), usual AS (
    SELECT card_id, country AS usual_country FROM card_transactions WHERE NOT is_fraud GROUP BY card_id, country
    QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY count(*) DESC, country) = 1
), alerted AS (
    SELECT card_id, count(*) AS alerts FROM stored_alerts GROUP BY ALL
)
SELECT card_id, coalesce(n, 0) AS total_transactions, coalesce(total, 0)::DECIMAL(22, 2) AS total_amount,
    coalesce(frauds, 0) AS fraud_count, coalesce(fraud_total, 0)::DECIMAL(22, 2) AS fraud_amount,
    first_fraud, last_fraud, usual_country, coalesce(alerts, 0) AS alert_count
FROM spending LEFT JOIN usual USING (card_id) FULL JOIN alerted USING (card_id)
