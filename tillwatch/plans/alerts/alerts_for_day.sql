SELECT row_number() OVER (ORDER BY alert_timestamp DESC, transaction_id) AS row_no, alert_timestamp::DATE AS alert_date, *
FROM stored_alerts
WHERE alert_timestamp::DATE = DATE '2025-03-18'
