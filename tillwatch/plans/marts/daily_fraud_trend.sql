WITH daily AS (
    SELECT country, tx_timestamp::DATE AS tx_date, count(*) AS n, count(*) FILTER (is_fraud) AS frauds
    FROM card_transactions GROUP BY ALL
), calendar AS (
    SELECT country, unnest((SELECT generate_series(min(tx_date), max(tx_date), INTERVAL 1 DAY) FROM daily))::DATE AS tx_date
    FROM (SELECT DISTINCT country FROM daily)
)
SELECT country, tx_date, coalesce(n, 0) AS total_transactions, coalesce(frauds, 0) AS fraud_count,
    100 * frauds / n AS rate_pct,
    coalesce(sum(n) OVER earlier, 0)::BIGINT AS prior_transactions,
    coalesce(sum(frauds) OVER earlier, 0)::BIGINT AS prior_frauds,
    100 * sum(frauds) OVER earlier / sum(n) OVER earlier AS prior_rate_pct
FROM calendar LEFT JOIN daily USING (country, tx_date)
WINDOW earlier AS (PARTITION BY country ORDER BY tx_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
