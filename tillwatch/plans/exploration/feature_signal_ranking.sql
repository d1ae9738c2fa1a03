WITH pairs AS (
    SELECT feature, v, is_fraud, count(*) / (SELECT count(*) FROM card_transactions) AS p
    FROM (
        SELECT unnest(['country', 'category', 'merchant', 'hour', 'amount']) AS feature, is_fraud,
            unnest([country, category, merchant, hour(tx_timestamp)::VARCHAR, floor(log2(1 + amount))::VARCHAR]) AS v
        FROM card_transactions
    )
    GROUP BY feature, v, is_fraud
), margins AS (
    SELECT *, sum(p) OVER (PARTITION BY feature, v) AS pv, sum(p) OVER (PARTITION BY feature, is_fraud) AS py FROM pairs
)
SELECT feature, count(DISTINCT v) AS value_count, sum(p * ln(p / (pv * py))) AS mutual_information,
    -sum(p * ln(pv)) AS feature_entropy,
    CASE WHEN value_count > 1 THEN mutual_information / feature_entropy END AS gain_ratio
FROM margins
GROUP BY feature
