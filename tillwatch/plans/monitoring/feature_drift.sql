WITH counts AS (
    SELECT week, feature, v, count(*) AS n
    FROM (
        SELECT date_trunc('week', tx_timestamp)::DATE AS week,
            unnest(['country', 'category', 'hour', 'day_of_week', 'amount']) AS feature,
            unnest([country, category, hour(tx_timestamp)::VARCHAR, isodow(tx_timestamp)::VARCHAR,
                floor(log2(1 + amount))::VARCHAR]) AS v
        FROM card_transactions
    )
    GROUP BY ALL
), bins AS (
    SELECT week_start, feature, v, sum(if(week = week_start, n, 0)) AS in_week, sum(if(week = week_start, 0, n)) AS in_base
    FROM (SELECT DISTINCT week AS week_start FROM counts WHERE week >= DATE '2025-03-31')
    JOIN counts ON week = week_start OR week < DATE '2025-03-31'
    GROUP BY ALL
), shares AS (
    SELECT *, (in_week + 0.5e0) / sum(in_week + 0.5e0) OVER g AS w, (in_base + 0.5e0) / sum(in_base + 0.5e0) OVER g AS b
    FROM bins WINDOW g AS (PARTITION BY week_start, feature)
)
SELECT week_start, feature, count(*) AS bin_count, sum(in_base)::BIGINT AS baseline_rows,
    sum(in_week)::BIGINT AS week_rows, sum((w - b) * ln(w / b)) AS psi
FROM shares
GROUP BY ALL
