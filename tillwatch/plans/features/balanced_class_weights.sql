SELECT transaction_id, label, count(*) OVER () / (2 * count(*) OVER (PARTITION BY label)) AS weight FROM model_inputs
