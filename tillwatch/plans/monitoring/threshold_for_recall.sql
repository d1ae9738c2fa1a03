WITH chosen AS (
    SELECT * FROM (SELECT *, unnest([80, 90, 95, 99]) AS target_pct FROM score_thresholds)
    WHERE all_frauds > 0 AND 100 * tp >= target_pct * all_frauds
    QUALIFY row_number() OVER (PARTITION BY scorer, target_pct ORDER BY threshold DESC) = 1
)
SELECT scorer, target_pct, threshold, tp AS true_positives, fp AS false_positives, tp / (tp + fp) AS precision,
    tp / all_frauds AS recall,
    (SELECT coalesce(sum(amount), 0)::DECIMAL(22, 2) FROM scored_rows
        WHERE scorer = chosen.scorer AND is_fraud AND score < threshold) AS missed_amount
FROM chosen
