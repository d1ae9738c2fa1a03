SELECT unnest(['alerts_by_card', 'alerts_by_day']) AS table_name, alert_timestamp::DATE AS alert_date, *
FROM label_alerts
UNION ALL
SELECT 'alerts_by_card', alert_timestamp::DATE, *
FROM stored_alerts ANTI JOIN label_alerts USING (card_id, alert_timestamp, transaction_id)
UNION ALL
SELECT 'alerts_by_day', alert_timestamp::DATE, *
FROM stored_alerts ANTI JOIN label_alerts USING (alert_timestamp, transaction_id)
