WITH matches AS (
    SELECT request_id, a.*, count(*) OVER (PARTITION BY request_id) AS match_count,
        row_number() OVER (PARTITION BY request_id ORDER BY alert_timestamp DESC, transaction_id) AS row_no
    FROM alert_requests r JOIN stored_alerts a
        ON coalesce(r.card_id = a.card_id, true) AND coalesce(r.alert_date = a.alert_timestamp::DATE, true)
    WHERE r.card_id IS NOT NULL OR r.alert_date IS NOT NULL
    QUALIFY row_no <= 20
)
SELECT request_id, coalesce(row_no, 0)::INT AS row_no, coalesce(match_count, 0) AS match_count,
    matches.card_id, alert_timestamp, transaction_id, amount, fraud_score
FROM alert_requests LEFT JOIN matches USING (request_id)
