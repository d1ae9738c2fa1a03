SELECT * FROM last_accepted_records
