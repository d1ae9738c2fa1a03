WITH grouped AS (
    SELECT section, group_value, count(*) AS total, count(*) FILTER (is_fraud) AS frauds
    FROM (
        SELECT unnest(['label', 'country', 'hour']) AS section,
            unnest([is_fraud::VARCHAR, country, hour(tx_timestamp)::VARCHAR]) AS group_value, is_fraud
        FROM card_transactions
    )
    GROUP BY ALL
)
SELECT section, group_value,
    (row_number() OVER (PARTITION BY section ORDER BY CASE section
        WHEN 'label' THEN -total WHEN 'country' THEN -frauds / total ELSE TRY_CAST(group_value AS INT) END, group_value
    ))::INT AS row_no,
    total, frauds, 100 * total / (SELECT count(*) FROM card_transactions) AS share_pct, 100 * frauds / total AS rate_pct
FROM grouped
