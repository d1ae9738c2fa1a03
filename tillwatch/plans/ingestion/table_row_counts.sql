SELECT 'card_transactions' AS table_name, count(*) AS row_count FROM card_transactions
UNION ALL SELECT 'transaction_feed', count(*) FROM transaction_feed
UNION ALL SELECT 'csv_lines', count(*) FROM csv_lines
UNION ALL SELECT 'stored_alerts', count(*) FROM stored_alerts
UNION ALL SELECT 'risk_scores', count(*) FROM risk_scores
UNION ALL SELECT 'alert_requests', count(*) FROM alert_requests
UNION ALL SELECT 'fraud_reports', count(*) FROM fraud_reports
