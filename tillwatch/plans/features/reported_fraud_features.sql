WITH known AS (
    SELECT t.card_id, merchant, tx_timestamp, min(reported_at) AS known_at
    FROM card_transactions t JOIN fraud_reports USING (transaction_id)
    GROUP BY transaction_id, t.card_id, merchant, tx_timestamp
), counted AS (
    SELECT transaction_id, card_id, merchant,
        rank() OVER (PARTITION BY merchant ORDER BY tx_timestamp) - 1 AS merchant_payments,
        (SELECT count(*) FROM known k
            WHERE k.merchant = t.merchant AND k.tx_timestamp < t.tx_timestamp AND known_at < t.tx_timestamp
        ) AS merchant_frauds,
        (SELECT list(known_at) FROM known k
            WHERE k.card_id = t.card_id AND k.tx_timestamp < t.tx_timestamp AND known_at < t.tx_timestamp
        ) AS card_reports
    FROM card_transactions t
)
SELECT * EXCLUDE (card_reports), merchant_frauds / nullif(merchant_payments, 0) AS merchant_fraud_rate,
    coalesce(len(card_reports), 0) AS card_frauds, list_max(card_reports) AS last_card_report
FROM counted
