WITH cells AS (
    SELECT delivered_on, unnest(range(1, 11))::INT AS field_no, unnest(f) AS cell,
        unnest(['transaction_id', 'tx_timestamp', 'card_id', 'amount', 'currency', 'merchant', 'category',
            'country', 'city', 'is_fraud']) AS column_name
    FROM csv_fields WHERE f IS NOT NULL
)
SELECT delivered_on, field_no, column_name,
    CASE WHEN bool_and(regexp_full_match(cell, '-?\d+')) THEN 'integer'
        WHEN bool_and(regexp_full_match(cell, '-?\d+(\.\d+)?')) THEN 'number'
        WHEN bool_and(regexp_full_match(cell, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND cell >= '0001'
            AND TRY_CAST(cell AS TIMESTAMP) IS NOT NULL) FILTER (cell IS NOT NULL) THEN 'timestamp'
        WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string' END AS inferred_type,
    count(cell) AS value_count, count(*) - count(cell) AS null_count
FROM cells
GROUP BY delivered_on, field_no, column_name
