SELECT scorer, threshold, tp + fp AS flagged_count, tp AS true_positives, tp / (tp + fp) AS precision,
    tp / nullif(all_frauds, 0) AS recall
FROM score_thresholds
