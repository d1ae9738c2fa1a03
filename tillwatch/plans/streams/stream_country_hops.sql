SELECT *, lag(transaction_id) OVER card AS previous_transaction_id, lag(tx_timestamp) OVER card AS previous_timestamp,
    lag(country) OVER card AS previous_country
FROM (SELECT card_id, tx_timestamp, transaction_id, arg_max(country, message_id) AS country FROM timely_messages GROUP BY ALL)
WINDOW card AS (PARTITION BY card_id ORDER BY tx_timestamp, transaction_id)
QUALIFY previous_country <> country AND tx_timestamp <= previous_timestamp + INTERVAL 60 MINUTE
