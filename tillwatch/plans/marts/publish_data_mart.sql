WITH countries AS (
    SELECT country, count(*) FILTER (is_fraud) AS fraud_count, count(*) AS total_transactions, sum(amount) AS total,
        ((20000 * fraud_count + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5, 2) AS fraud_rate_pct
    FROM card_transactions GROUP BY country
)
SELECT (row_number() OVER (ORDER BY fraud_rate_pct DESC, total DESC, country))::INT AS risk_rank, * EXCLUDE (total)
FROM countries
QUALIFY risk_rank <= 5
