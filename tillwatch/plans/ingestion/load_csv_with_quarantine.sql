SELECT line_id,
    CASE WHEN status = 'invalid' THEN status
        WHEN row_number() OVER (
            PARTITION BY transaction_id, status ORDER BY delivered_on DESC, file_name DESC, line_no DESC, line_id DESC
        ) = 1 THEN 'loaded'
        ELSE 'superseded' END AS status,
    * EXCLUDE (line_id, delivered_on, file_name, line_no, status)
FROM csv_records WHERE status <> 'malformed'
UNION ALL BY NAME
SELECT line_id, status FROM csv_records WHERE status = 'malformed'
