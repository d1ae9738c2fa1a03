WITH verdicts AS (
    SELECT scorer, unnest(['non_fraud', 'fraud']) AS row_name, unnest([NOT is_fraud, is_fraud]) AS actual,
        unnest([score <= 0.5, score > 0.5]) AS predicted
    FROM scored_rows
), classes AS (
    SELECT scorer, row_name, count(*) FILTER (actual) AS n,
        coalesce(avg(actual::INT) FILTER (predicted), 0) AS p, coalesce(avg(predicted::INT) FILTER (actual), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM verdicts GROUP BY scorer, row_name
)
SELECT scorer, row_name, p AS precision, r AS recall, f AS f1, n AS support FROM classes
UNION ALL SELECT scorer, 'accuracy', NULL, NULL, sum(r * n) / sum(n), sum(n)::BIGINT FROM classes GROUP BY scorer
UNION ALL SELECT scorer, 'macro_avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes GROUP BY scorer
UNION ALL SELECT scorer, 'weighted_avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n), sum(n)::BIGINT
FROM classes GROUP BY scorer
