SELECT transaction_id, card_id,
    count(*) OVER last_hour AS count_1h, count(*) OVER last_day AS count_24h, count(*) OVER last_week AS count_7d,
    coalesce(sum(amount) OVER last_hour, 0)::DECIMAL(22, 2) AS amount_1h,
    coalesce(sum(amount) OVER last_day, 0)::DECIMAL(22, 2) AS amount_24h,
    coalesce(sum(amount) OVER last_week, 0)::DECIMAL(22, 2) AS amount_7d,
    count(DISTINCT country) OVER last_day AS countries_24h, max(amount) OVER last_day AS max_amount_24h
FROM (SELECT *, epoch_us(tx_timestamp) AS micros FROM card_transactions)
WINDOW last_hour AS (PARTITION BY card_id ORDER BY micros RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING),
    last_day AS (PARTITION BY card_id ORDER BY micros RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING),
    last_week AS (PARTITION BY card_id ORDER BY micros RANGE BETWEEN 604800000000 PRECEDING AND 1 PRECEDING)
