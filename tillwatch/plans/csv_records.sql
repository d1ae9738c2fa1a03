-- Each CSV record with its typed fields and its status.
WITH typed AS (
    SELECT line_id, delivered_on, file_name, line_no, f,
        f[1] AS transaction_id,
        CASE WHEN regexp_full_match(f[2], '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND f[2] >= '0001'
            THEN TRY_CAST(f[2] AS TIMESTAMP) END AS tx_timestamp,
        f[3] AS card_id,
        CASE WHEN regexp_full_match(f[4], '-?\d+(\.\d+)?') THEN TRY_CAST(
            round(TRY_CAST(regexp_extract(f[4], '-?\d+(\.\d{1,3})?') AS DECIMAL(30, 3)), 2) AS DECIMAL(12, 2)
        ) END AS amount,
        f[5] AS currency, f[6] AS merchant, f[7] AS category, f[8] AS country, f[9] AS city,
        CASE WHEN lower(f[10]) IN ('true', 't', 'yes', 'y', '1') THEN true
            WHEN lower(f[10]) IN ('false', 'f', 'no', 'n', '0') THEN false END AS is_fraud
    FROM csv_fields
)
SELECT * EXCLUDE (f), CASE
    WHEN f IS NULL OR (f[2] IS NOT NULL AND tx_timestamp IS NULL) OR (f[4] IS NOT NULL AND amount IS NULL)
        OR (f[10] IS NOT NULL AND is_fraud IS NULL) THEN 'malformed'
    WHEN length(transaction_id) <= 20 AND tx_timestamp IS NOT NULL AND length(card_id) <= 20 AND amount >= 0
        AND length(currency) <= 3 AND length(merchant) <= 100 AND length(category) <= 50 AND length(country) <= 2
        AND coalesce(length(city), 0) <= 100 AND is_fraud IS NOT NULL THEN 'valid'
    ELSE 'invalid' END AS status
FROM typed
