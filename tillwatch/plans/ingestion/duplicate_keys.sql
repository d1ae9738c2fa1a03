WITH keyed AS (
    SELECT 'transaction' AS key_name, NULL AS key_card, NULL AS key_time, * FROM transaction_feed
    UNION ALL
    SELECT 'alert', card_id, tx_timestamp, * FROM transaction_feed WHERE card_id IS NOT NULL AND tx_timestamp IS NOT NULL
)
SELECT key_name, transaction_id, key_card AS card_id, key_time AS tx_timestamp,
    count(*) AS row_count, count(DISTINCT message_id) AS message_count,
    count(DISTINCT (keyed.tx_timestamp, keyed.card_id, amount, currency, merchant, category, country, city, is_fraud))
        AS version_count
FROM keyed
WHERE transaction_id IS NOT NULL
GROUP BY key_name, transaction_id, key_card, key_time
HAVING count(*) > 1
