WITH amounts AS (
    SELECT is_fraud, cents, if(lo = hi, lo - 50, lo) AS low, if(lo = hi, 100, hi - lo) AS width
    FROM (
        SELECT is_fraud, (amount * 100)::BIGINT AS cents, min(cents) OVER () AS lo, max(cents) OVER () AS hi
        FROM card_transactions
    )
), bins AS (
    SELECT *, unnest(range(1, 51))::INT AS bin_no FROM (SELECT DISTINCT is_fraud, low, width FROM amounts)
), counts AS (
    SELECT is_fraud, least((cents - low) * 50 // width + 1, 50) AS bin_no, count(*) AS n FROM amounts GROUP BY ALL
)
SELECT is_fraud, bins.bin_no, (low + width * (bins.bin_no - 1) / 50) / 100 AS bin_low,
    (low + width * bins.bin_no / 50) / 100 AS bin_high, coalesce(n, 0) AS tx_count
FROM bins LEFT JOIN counts USING (is_fraud, bin_no)
