WITH gaps AS (
    SELECT *, tx_timestamp - lag(tx_timestamp) OVER (PARTITION BY card_id ORDER BY tx_timestamp) AS gap
    FROM timely_messages
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY card_id ORDER BY tx_timestamp) AS session_no
    FROM gaps
)
SELECT card_id, min(tx_timestamp) AS session_start, max(tx_timestamp) AS session_end,
    count(DISTINCT message_id) AS message_count, bool_or(is_fraud) AS any_fraud, max(amount) AS max_amount
FROM numbered
GROUP BY card_id, session_no
