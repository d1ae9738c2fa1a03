SELECT scorer, least(floor(score * 10) + 1, 10)::INT AS band_no, count(*) AS scored_count,
    count(*) FILTER (is_fraud) AS fraud_count, avg(score) AS mean_score, avg(is_fraud::INT) AS fraud_share,
    avg(pow(score - is_fraud::INT, 2)) AS brier_score
FROM scored_rows
GROUP BY scorer, band_no
