WITH scaling AS (
    SELECT place, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS scale
    FROM (SELECT unnest(range(5)) AS place, unnest([amount, log_amount, hour, day_of_week, is_night]) AS x FROM model_inputs)
    GROUP BY place
), cells AS (
    SELECT transaction_id, country, category, is_fraud::INT AS label, unnest(range(5)) AS place,
        unnest([amount::DOUBLE, ln(1 + amount::DOUBLE), hour(tx_timestamp), isodow(tx_timestamp) - 1,
            (hour(tx_timestamp) BETWEEN 1 AND 5)::INT]) AS x
    FROM latest_messages
), scaled AS (
    SELECT transaction_id, country, category, label, list((x - mean) / scale ORDER BY place) AS z,
        ARRAY(SELECT DISTINCT country FROM model_inputs ORDER BY 1) AS countries,
        ARRAY(SELECT DISTINCT category FROM model_inputs ORDER BY 1) AS categories
    FROM cells JOIN scaling USING (place) GROUP BY transaction_id, country, category, label
)
SELECT transaction_id,
    [(v = country)::DOUBLE FOR v IN countries] || [(v = category)::DOUBLE FOR v IN categories] || z AS features, label
FROM scaled
