SELECT transaction_id, array_to_string([
    CASE WHEN regexp_matches(field, '[,"\r\n]') THEN '"' || replace(field, '"', '""') || '"' ELSE coalesce(field, '') END
    FOR field IN [transaction_id, strftime(tx_timestamp, '%Y-%m-%dT%H:%M:%S'), card_id, amount::VARCHAR, currency,
        merchant, category, country, city, CASE WHEN is_fraud THEN 'True' ELSE 'False' END]
], ',') AS record_text
FROM card_transactions
