WITH written AS (
    SELECT *, NULL::BIGINT AS message_id FROM stored_alerts
    UNION ALL
    SELECT card_id, tx_timestamp, transaction_id, amount, currency, merchant, category, country, 0.95::FLOAT, message_id
    FROM valid_messages WHERE is_fraud
)
SELECT * EXCLUDE (message_id)
FROM (SELECT unnest(['alerts_by_card', 'alerts_by_day']) AS table_name, alert_timestamp::DATE AS alert_date, * FROM written)
QUALIFY row_number() OVER (
    PARTITION BY table_name, alert_timestamp, transaction_id, CASE WHEN table_name = 'alerts_by_card' THEN card_id END
    ORDER BY message_id DESC NULLS LAST
) = 1
