WITH layout AS (
    SELECT unnest(range(1, 13))::INT AS column_no,
        unnest(['message_id', 'received_at', 'transaction_id', 'tx_timestamp', 'card_id', 'amount', 'currency',
            'merchant', 'category', 'country', 'city', 'is_fraud']) AS column_name,
        unnest(['bigint', 'timestamp_ntz', 'string', 'timestamp_ntz', 'string', 'decimal(14,2)', 'string',
            'string', 'string', 'string', 'string', 'boolean']) AS data_type
), filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM transaction_feed) ON COLUMNS(*) INTO NAME column_name VALUE non_null_count
), different AS (
    UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM transaction_feed)
    ON COLUMNS(*) INTO NAME column_name VALUE distinct_count
)
SELECT column_name, column_no, data_type, (SELECT count(*) FROM transaction_feed) AS row_count, 12 AS column_count,
    non_null_count, distinct_count
FROM layout JOIN filled USING (column_name) JOIN different USING (column_name)
