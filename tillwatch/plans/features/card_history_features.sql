SELECT transaction_id, card_id, row_number() OVER card AS sequence_no,
    (epoch_us(tx_timestamp) - epoch_us(lag(tx_timestamp) OVER card)) // 1000000 AS seconds_since_previous,
    country <> lag(country) OVER card AS country_changed,
    row_number() OVER (PARTITION BY card_id, merchant ORDER BY tx_timestamp, transaction_id) = 1 AS new_merchant,
    avg(amount) OVER (card ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_mean_amount,
    amount / nullif(prior_mean_amount, 0) AS amount_ratio
FROM card_transactions
WINDOW card AS (PARTITION BY card_id ORDER BY tx_timestamp, transaction_id)
