WITH RECURSIVE edges AS (
    SELECT 'card' AS node_type, card_id AS node_id, 'merchant' AS to_type, merchant AS to_id FROM card_transactions
    UNION SELECT 'merchant', merchant, 'card', card_id FROM card_transactions
), seeds AS (
    SELECT 'card' AS node_type, card_id AS node_id, count(*) / sum(count(*)) OVER () AS seed
    FROM card_transactions WHERE is_fraud GROUP BY card_id
), nodes AS (
    SELECT node_type, node_id, count(*) AS degree, coalesce(max(seed), 0) AS seed
    FROM edges LEFT JOIN seeds USING (node_type, node_id) GROUP BY ALL
), walk AS (
    SELECT 0 AS step, node_type, node_id, degree, seed AS risk FROM nodes
    UNION ALL
    SELECT w.step + 1, n.node_type, n.node_id, n.degree, 0.15 * n.seed + 0.85 * sum(w.risk / w.degree)
    FROM walk w JOIN edges e USING (node_type, node_id) JOIN nodes n ON n.node_type = e.to_type AND n.node_id = e.to_id
    WHERE w.step < 10
    GROUP BY w.step, n.node_type, n.node_id, n.degree, n.seed
)
SELECT * EXCLUDE (step) FROM walk WHERE step = 10
