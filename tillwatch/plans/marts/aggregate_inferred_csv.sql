WITH readable AS (
    SELECT nullif(category, '') AS category, nullif(country, '') AS country, nullif(merchant, '') AS merchant,
        hour(tx_timestamp)::INT AS hour_of_day, amount, is_fraud
    FROM card_transactions
), totals AS (
    SELECT category, country, hour_of_day, merchant, is_fraud,
        CASE WHEN grouping(merchant) = 0 THEN 'top_fraud_merchants' WHEN grouping(category) = 0 THEN 'fraud_by_category'
            WHEN grouping(country) = 0 THEN 'fraud_by_country' ELSE 'fraud_by_hour' END AS dataset,
        count(*) AS n, count(*) FILTER (is_fraud) AS fraud_count, sum(amount)::DECIMAL(22, 2) AS total,
        sum(if(is_fraud, amount, 0))::DECIMAL(22, 2) AS fraud_total,
        (sign(sum(amount)) * (((abs(sum(amount)) * 200)::BIGINT + count(amount)) // (2 * nullif(count(amount), 0)))
            * 0.01)::DECIMAL(12, 2) AS mean,
        ((20000 * fraud_count + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5, 2) AS fraud_rate_pct
    FROM readable
    GROUP BY GROUPING SETS ((category), (country), (hour_of_day), (merchant, category, is_fraud))
)
SELECT dataset, category, country, hour_of_day, merchant, n AS total_transactions, fraud_count,
    CASE WHEN dataset <> 'fraud_by_hour' THEN total END AS total_amount,
    CASE WHEN dataset = 'fraud_by_category' THEN fraud_total END AS fraud_amount,
    CASE WHEN dataset = 'fraud_by_category' THEN mean END AS avg_amount,
    NULL::DECIMAL(12, 2) AS avg_fraud_amount, fraud_rate_pct
FROM totals WHERE dataset <> 'top_fraud_merchants'
UNION ALL BY NAME (
    SELECT dataset, category, merchant, fraud_count, total AS fraud_amount, mean AS avg_fraud_amount
    FROM totals WHERE is_fraud
    ORDER BY fraud_count DESC, merchant NULLS FIRST, category NULLS FIRST LIMIT 20
)
