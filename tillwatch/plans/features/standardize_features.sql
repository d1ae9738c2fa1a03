WITH cells AS (
    SELECT transaction_id, is_training, unnest(range(5)) AS place,
        unnest([amount, log_amount, hour, day_of_week, is_night]) AS x
    FROM model_inputs
), scaling AS (
    SELECT place, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS scale FROM cells WHERE is_training GROUP BY place
), scaled AS (
    SELECT transaction_id, list((x - mean) / scale ORDER BY place) AS z
    FROM cells LEFT JOIN scaling USING (place) GROUP BY transaction_id
)
SELECT transaction_id, z[1] AS z_amount, z[2] AS z_log_amount, z[3] AS z_hour, z[4] AS z_day_of_week, z[5] AS z_is_night
FROM scaled
