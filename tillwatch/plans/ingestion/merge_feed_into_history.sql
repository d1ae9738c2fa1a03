SELECT *, CASE
    WHEN transaction_id NOT IN (SELECT transaction_id FROM card_transactions) THEN 'inserted'
    WHEN transaction_id IN (SELECT transaction_id FROM (FROM current_transactions EXCEPT FROM card_transactions))
        THEN 'updated'
    ELSE 'unchanged' END AS outcome
FROM current_transactions
