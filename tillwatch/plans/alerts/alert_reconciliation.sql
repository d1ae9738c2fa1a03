SELECT a.transaction_id, a.alert_timestamp, a.card_id, CASE
    WHEN t.transaction_id IS NULL THEN 'orphaned'
    WHEN NOT t.is_fraud THEN 'cleared'
    WHEN t.tx_timestamp <> a.alert_timestamp THEN 'retimed'
    WHEN a.card_id = t.card_id AND a.amount = t.amount AND a.currency = t.currency AND a.merchant = t.merchant
        AND a.category = t.category AND a.country = t.country THEN 'current'
    ELSE 'changed' END AS status
FROM stored_alerts a LEFT JOIN card_transactions t ON a.transaction_id = t.transaction_id
UNION ALL
SELECT transaction_id, alert_timestamp, card_id, 'missing'
FROM label_alerts ANTI JOIN stored_alerts USING (transaction_id, alert_timestamp)
