-- The feed, with whether each row keeps all transaction constraints.
SELECT *, coalesce(
    length(transaction_id) <= 20 AND tx_timestamp IS NOT NULL AND length(card_id) <= 20
    AND amount >= 0 AND amount < 10000000000 AND length(currency) <= 3 AND length(merchant) <= 100
    AND length(category) <= 50 AND length(country) <= 2 AND coalesce(length(city), 0) <= 100
    AND is_fraud IS NOT NULL, false) AS is_valid
FROM transaction_feed
