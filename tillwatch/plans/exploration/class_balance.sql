SELECT (row_number() OVER (ORDER BY count(*) DESC, is_fraud))::INT AS row_no, is_fraud, count(*) AS total,
    100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM card_transactions
GROUP BY is_fraud
