SELECT * EXCLUDE (is_valid) REPLACE (TRY_CAST(amount AS DECIMAL(12, 2)) AS amount)
FROM checked_messages
WHERE is_valid
