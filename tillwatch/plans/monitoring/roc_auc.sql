-- The Mann-Whitney statistic, from the mean ranks of the frauds.
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY scorer ORDER BY score) + (count(*) OVER (PARTITION BY scorer, score) - 1) / 2 AS r
    FROM scored_rows
)
SELECT scorer, count(*) AS scored_count, count(*) FILTER (is_fraud) AS fraud_count,
    (avg(r) FILTER (is_fraud) - (fraud_count + 1) / 2) / nullif(scored_count - fraud_count, 0) AS roc_auc
FROM ranked
GROUP BY scorer
