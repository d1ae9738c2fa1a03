WITH repeated AS (
    SELECT delivered_on, transaction_id FROM csv_records WHERE status <> 'malformed' AND transaction_id IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1
), counted AS (
    SELECT l.delivered_on, count(DISTINCT l.file_name) AS file_count, count(status) AS record_count,
        count(*) FILTER (status = 'malformed') AS malformed_count, count(*) FILTER (status = 'invalid') AS invalid_count,
        (SELECT count(*) FROM repeated WHERE delivered_on = l.delivered_on) AS duplicate_ids,
        count(*) FILTER (status <> 'malformed' AND is_fraud) AS fraud_count,
        nullif(count(*) FILTER (status <> 'malformed'), 0) AS parsed
    FROM csv_lines l LEFT JOIN csv_records USING (line_id)
    GROUP BY l.delivered_on
)
SELECT * EXCLUDE (fraud_count, parsed), malformed_count + invalid_count + duplicate_ids = 0 AS accepted, fraud_count,
    ((20000 * fraud_count + parsed) // (2 * parsed) * 0.01)::DECIMAL(5, 2) AS fraud_pct
FROM counted
