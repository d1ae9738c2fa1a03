SELECT received_at::DATE AS received_date, count(*) AS message_count, count(*) FILTER (NOT is_valid) AS invalid_count,
    count(*) FILTER (is_valid AND received_at > tx_timestamp + INTERVAL 24 HOUR) AS late_count,
    count(*) FILTER (is_valid AND (country NOT IN (SELECT country FROM card_transactions)
        OR category NOT IN (SELECT category FROM card_transactions))) AS unseen_count,
    (avg(ln(1 + CASE WHEN is_valid THEN amount END)) - (SELECT avg(log_amount) FROM model_inputs))
        / (SELECT stddev_pop(log_amount) FROM model_inputs HAVING min(amount) < max(amount)) AS amount_shift
FROM (SELECT DISTINCT * FROM checked_messages)
GROUP BY received_date
