WITH raised AS (
    SELECT card_id, tx_timestamp AS alert_timestamp, transaction_id, amount FROM last_accepted_records WHERE is_fraud
), contents (table_name, frauds, amount) AS (
    SELECT 'transactions', is_fraud::INT, amount FROM last_accepted_records
    UNION ALL SELECT unnest(['alerts_by_card', 'alerts_by_day']), NULL, amount FROM raised
    UNION ALL SELECT 'alerts_by_card', NULL, amount
        FROM stored_alerts ANTI JOIN raised USING (card_id, alert_timestamp, transaction_id)
    UNION ALL SELECT 'alerts_by_day', NULL, amount
        FROM stored_alerts ANTI JOIN raised USING (alert_timestamp, transaction_id)
    UNION ALL SELECT 'mart_fraud_by_category', sum(is_fraud::INT), sum(amount) FROM last_accepted_records GROUP BY category
    UNION ALL SELECT 'mart_fraud_by_country', sum(is_fraud::INT), sum(amount) FROM last_accepted_records GROUP BY country
    UNION ALL SELECT 'mart_fraud_by_hour', sum(is_fraud::INT), NULL FROM last_accepted_records GROUP BY hour(tx_timestamp)
    UNION ALL (
        SELECT 'mart_top_fraud_merchants', count(*), sum(amount) FROM last_accepted_records WHERE is_fraud
        GROUP BY merchant, category ORDER BY count(*) DESC, merchant, category LIMIT 20
    )
), expected (table_name) AS (
    VALUES ('transactions'), ('alerts_by_card'), ('alerts_by_day'), ('mart_fraud_by_category'),
        ('mart_fraud_by_country'), ('mart_fraud_by_hour'), ('mart_top_fraud_merchants')
)
SELECT e.table_name, count(c.table_name) AS row_count,
    CASE WHEN e.table_name NOT LIKE 'alerts%' THEN coalesce(sum(frauds), 0)::BIGINT END AS fraud_total,
    CASE WHEN e.table_name <> 'mart_fraud_by_hour' THEN coalesce(sum(amount), 0)::DECIMAL(22, 2) END AS amount_total
FROM expected e LEFT JOIN contents c ON e.table_name = c.table_name
GROUP BY e.table_name
