SELECT * EXCLUDE (line_id, delivered_on, line_no, status) FROM csv_records WHERE status = 'valid'
