-- The transactions of the last delivery that has only valid records and no repeated id.
WITH rejected AS (
    SELECT delivered_on FROM csv_records GROUP BY ALL
    HAVING bool_or(status <> 'valid') OR count(DISTINCT transaction_id) < count(*)
)
SELECT * EXCLUDE (line_id, delivered_on, file_name, line_no, status)
FROM csv_records
WHERE delivered_on = (SELECT max(delivered_on) FROM csv_lines WHERE delivered_on NOT IN (FROM rejected))
