WITH deliveries AS (
    SELECT DISTINCT delivered_on,
        if(delivered_on IN (SELECT delivered_on FROM csv_records WHERE status = 'malformed'), 'refused', 'read') AS outcome
    FROM csv_lines
)
SELECT d.*, r.* EXCLUDE (line_id, delivered_on, file_name, line_no, status)
FROM deliveries d LEFT JOIN csv_records r ON r.delivered_on = d.delivered_on AND outcome = 'read'
