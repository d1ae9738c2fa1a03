WITH corners AS (
    SELECT scorer, threshold, fp, tp, all_frauds, all_non_frauds
    FROM score_thresholds
    WINDOW w AS (PARTITION BY scorer ORDER BY threshold DESC)
    QUALIFY coalesce(lag(fp) OVER w + lead(fp) OVER w <> 2 * fp OR lag(tp) OVER w + lead(tp) OVER w <> 2 * tp, true)
    UNION
    SELECT scorer, 'infinity'::DOUBLE, 0, 0, all_frauds, all_non_frauds FROM score_thresholds
)
SELECT scorer, row_number() OVER (PARTITION BY scorer ORDER BY threshold DESC) - 1 AS point_no, threshold,
    fp AS false_positives, tp AS true_positives, fp / nullif(all_non_frauds, 0) AS fpr, tp / nullif(all_frauds, 0) AS tpr
FROM corners
