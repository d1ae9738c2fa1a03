SELECT (row_number() OVER (ORDER BY hour))::INT AS row_no, *,
    100 * total / sum(total) OVER () AS share_pct, 100 * frauds / total AS rate_pct
FROM (SELECT hour, count(*) AS total, count(*) FILTER (label = 1) AS frauds FROM model_inputs GROUP BY ALL)
