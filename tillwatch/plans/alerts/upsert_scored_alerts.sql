WITH raised AS (
    SELECT card_id, tx_timestamp AS alert_timestamp, transaction_id, amount, currency, merchant, category, country,
        score::FLOAT AS fraud_score
    FROM scored_rows WHERE scorer = 'challenger' AND score > 0.5
)
SELECT *, 'kept' AS outcome FROM stored_alerts ANTI JOIN raised USING (card_id, alert_timestamp, transaction_id)
UNION ALL
SELECT *, 'replaced' FROM raised SEMI JOIN stored_alerts USING (card_id, alert_timestamp, transaction_id)
UNION ALL
SELECT *, 'inserted' FROM raised ANTI JOIN stored_alerts USING (card_id, alert_timestamp, transaction_id)
