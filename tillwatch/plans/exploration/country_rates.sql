SELECT (row_number() OVER (ORDER BY frauds / total DESC, country))::INT AS row_no, *,
    100 * total / sum(total) OVER () AS share_pct, 100 * frauds / total AS rate_pct
FROM (SELECT country, count(*) AS total, count(*) FILTER (is_fraud) AS frauds FROM card_transactions GROUP BY ALL)
