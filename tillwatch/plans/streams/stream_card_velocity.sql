WITH payments AS (
    SELECT DISTINCT card_id, tx_timestamp, transaction_id, time_bucket(INTERVAL 5 MINUTE, tx_timestamp) AS slot
    FROM timely_messages
)
SELECT card_id, window_start, count(*) AS event_count, min(tx_timestamp) AS first_time, max(tx_timestamp) AS last_time
FROM (SELECT *, unnest([slot, slot - INTERVAL 5 MINUTE]) AS window_start FROM payments)
GROUP BY ALL
HAVING count(*) >= 3
