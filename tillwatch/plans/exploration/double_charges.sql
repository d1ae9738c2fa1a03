SELECT transaction_id, tx_timestamp, card_id, merchant, amount, is_fraud,
    lag(transaction_id) OVER same_charge AS previous_transaction_id,
    lag(tx_timestamp) OVER same_charge AS previous_timestamp
FROM card_transactions
WHERE amount > 0
WINDOW same_charge AS (PARTITION BY card_id, merchant, amount ORDER BY tx_timestamp, transaction_id)
QUALIFY tx_timestamp <= previous_timestamp + INTERVAL 2 MINUTE
