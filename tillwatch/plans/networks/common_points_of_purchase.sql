WITH first_frauds AS (
    SELECT card_id, min(tx_timestamp) AS first_fraud FROM card_transactions WHERE is_fraud GROUP BY card_id
), merchants AS (
    SELECT merchant, count(DISTINCT card_id) AS card_count, count(DISTINCT card_id) FILTER (
        first_fraud > tx_timestamp AND first_fraud <= tx_timestamp + INTERVAL 7 DAY
    ) AS exposed_cards
    FROM card_transactions LEFT JOIN first_frauds USING (card_id)
    WHERE NOT is_fraud
    GROUP BY merchant
)
SELECT merchant, card_count, exposed_cards, card_count * p AS expected_cards,
    (exposed_cards - card_count * p) / nullif(sqrt(card_count * p * (1 - p)), 0) AS z_score
FROM (SELECT *, sum(exposed_cards) OVER () / sum(card_count) OVER () AS p FROM merchants)
