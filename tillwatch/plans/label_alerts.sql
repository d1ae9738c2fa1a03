-- One alert per labelled fraud of the history.
SELECT card_id, tx_timestamp AS alert_timestamp, transaction_id, amount, currency, merchant, category, country,
    0.95::FLOAT AS fraud_score
FROM card_transactions
WHERE is_fraud
