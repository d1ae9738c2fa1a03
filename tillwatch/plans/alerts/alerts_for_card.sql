SELECT row_number() OVER (ORDER BY alert_timestamp DESC, transaction_id) AS row_no, *
FROM stored_alerts
WHERE card_id = 'CRD-0000000001'
