WITH amounts AS (
    SELECT category, is_fraud, (amount * 100)::BIGINT AS cents FROM card_transactions
), boxes AS (
    SELECT category, is_fraud, quantile_cont(cents, 0.25) AS a, quantile_cont(cents, 0.5) AS m,
        quantile_cont(cents, 0.75) AS b
    FROM amounts GROUP BY ALL
)
SELECT category, is_fraud, count(*) AS tx_count, a / 100 AS q1, m / 100 AS median, b / 100 AS q3,
    least(a, min(cents) FILTER (cents >= a - 1.5 * (b - a))) / 100 AS whisker_low,
    greatest(b, max(cents) FILTER (cents <= b + 1.5 * (b - a))) / 100 AS whisker_high,
    count(*) FILTER (cents NOT BETWEEN a - 1.5 * (b - a) AND b + 1.5 * (b - a)) AS outlier_count
FROM amounts JOIN boxes USING (category, is_fraud)
GROUP BY category, is_fraud, a, m, b
