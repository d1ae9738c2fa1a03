WITH stored AS (
    SELECT 'transaction' AS kind, country, is_fraud FROM card_transactions
    UNION ALL SELECT unnest(['card', 'day']), country, false FROM label_alerts
    UNION ALL SELECT 'card', country, false
    FROM stored_alerts ANTI JOIN label_alerts USING (card_id, alert_timestamp, transaction_id)
    UNION ALL SELECT 'day', country, false FROM stored_alerts ANTI JOIN label_alerts USING (alert_timestamp, transaction_id)
)
SELECT country, count(*) FILTER (kind = 'transaction') AS total_transactions, count(*) FILTER (is_fraud) AS fraud_count,
    total_transactions AS stored_transactions,
    count(*) FILTER (kind = 'card') AS card_alerts, count(*) FILTER (kind = 'day') AS day_alerts
FROM stored GROUP BY country
