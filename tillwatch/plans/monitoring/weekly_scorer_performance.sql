WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY scorer, week_start ORDER BY score)
        + (count(*) OVER (PARTITION BY scorer, week_start, score) - 1) / 2 AS r
    FROM (SELECT *, date_trunc('week', tx_timestamp)::DATE AS week_start FROM scored_rows)
)
SELECT scorer, week_start, count(*) AS scored_count, count(*) FILTER (is_fraud) AS fraud_count,
    count(*) FILTER (score > 0.5) AS flagged_count,
    coalesce(avg(is_fraud::INT) FILTER (score > 0.5), 0) AS precision,
    coalesce(avg((score > 0.5)::INT) FILTER (is_fraud), 0) AS recall,
    (avg(r) FILTER (is_fraud) - (fraud_count + 1) / 2) / nullif(scored_count - fraud_count, 0) AS roc_auc
FROM ranked
GROUP BY scorer, week_start
