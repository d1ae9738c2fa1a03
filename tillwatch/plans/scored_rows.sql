-- The usable risk scores with their transactions.
SELECT * FROM (SELECT DISTINCT * FROM risk_scores WHERE score BETWEEN 0 AND 1)
JOIN card_transactions USING (transaction_id)
