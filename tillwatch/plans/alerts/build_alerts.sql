SELECT alert_timestamp::DATE AS alert_date, * FROM label_alerts
