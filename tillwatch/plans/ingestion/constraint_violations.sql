WITH checked AS (
    SELECT message_id,
        transaction_id IS NULL AS transaction_id_not_null, tx_timestamp IS NULL AS tx_timestamp_not_null,
        card_id IS NULL AS card_id_not_null, amount IS NULL AS amount_not_null, currency IS NULL AS currency_not_null,
        merchant IS NULL AS merchant_not_null, category IS NULL AS category_not_null,
        country IS NULL AS country_not_null, is_fraud IS NULL AS is_fraud_not_null,
        length(transaction_id) > 20 AS transaction_id_length, length(card_id) > 20 AS card_id_length,
        length(currency) > 3 AS currency_length, length(merchant) > 100 AS merchant_length,
        length(category) > 50 AS category_length, length(country) > 2 AS country_length,
        length(city) > 100 AS city_length,
        amount < 0 AS amount_non_negative, abs(amount) >= 10000000000 AS amount_precision
    FROM transaction_feed
    -- A row that breaks nothing keeps every rule listed when the feed is empty.
    UNION ALL BY NAME SELECT NULL AS message_id
)
SELECT rule_name, count(*) FILTER (broken) AS violations, min(message_id) FILTER (broken) AS first_message_id
FROM checked UNPIVOT INCLUDE NULLS (broken FOR rule_name IN (COLUMNS(* EXCLUDE (message_id))))
GROUP BY rule_name
