WITH scores AS (
    SELECT DISTINCT *, date_trunc('week', scored_at)::DATE AS week FROM risk_scores WHERE score BETWEEN 0 AND 1
), sides AS (
    SELECT scorer, week AS week_start, score, true AS is_present FROM scores
    UNION ALL SELECT scorer, week + 7, score, false FROM scores
), gaps AS (
    SELECT *, abs(
        count(*) FILTER (is_present) OVER (g ORDER BY score) / nullif(count(*) FILTER (is_present) OVER g, 0)
        - count(*) FILTER (NOT is_present) OVER (g ORDER BY score) / nullif(count(*) FILTER (NOT is_present) OVER g, 0)
    ) AS gap
    FROM sides WINDOW g AS (PARTITION BY scorer, week_start)
)
SELECT scorer, week_start, count(*) FILTER (is_present) AS score_count, count(*) FILTER (NOT is_present) AS previous_count,
    avg(score) FILTER (is_present) AS mean_score, avg(score) FILTER (NOT is_present) AS previous_mean,
    max(gap) AS ks_distance
FROM gaps
GROUP BY ALL
HAVING score_count > 0 AND previous_count > 0
