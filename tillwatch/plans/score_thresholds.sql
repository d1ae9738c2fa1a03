-- Each distinct score of a scorer, with the classes at it, at or above it, and overall.
SELECT *,
    (sum(frauds) OVER downwards)::BIGINT AS tp, (sum(non_frauds) OVER downwards)::BIGINT AS fp,
    (sum(frauds) OVER whole)::BIGINT AS all_frauds, (sum(non_frauds) OVER whole)::BIGINT AS all_non_frauds
FROM (
    SELECT scorer, score AS threshold, count(*) FILTER (is_fraud) AS frauds, count(*) FILTER (NOT is_fraud) AS non_frauds
    FROM scored_rows GROUP BY ALL
)
WINDOW whole AS (PARTITION BY scorer), downwards AS (PARTITION BY scorer ORDER BY threshold DESC)
