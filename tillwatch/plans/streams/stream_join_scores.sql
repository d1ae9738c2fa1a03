SELECT DISTINCT m.card_id, m.tx_timestamp, m.transaction_id, s.scored_at, s.score
FROM timely_messages m LEFT JOIN risk_scores s
    ON s.transaction_id = m.transaction_id AND s.scorer = 'incumbent' AND s.score BETWEEN 0 AND 1
    AND s.scored_at BETWEEN m.tx_timestamp AND m.tx_timestamp + INTERVAL 10 MINUTE
