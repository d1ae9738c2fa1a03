WITH cells AS (
    SELECT scorer, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted, is_fraud, score FROM scored_rows
)
SELECT scorer, actual, predicted, count(*) FILTER (is_fraud::INT = actual AND (score > 0.5)::INT = predicted) AS tx_count
FROM cells
GROUP BY scorer, actual, predicted
