SELECT scorer, count(*) AS threshold_count, sum(frauds) / sum(frauds + non_frauds) AS fraud_share,
    sum(frauds / nullif(all_frauds, 0) * tp / (tp + fp)) AS average_precision
FROM score_thresholds
GROUP BY scorer
