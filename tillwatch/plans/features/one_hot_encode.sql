WITH known AS (
    SELECT transaction_id, country, category,
        ARRAY(SELECT DISTINCT country FROM model_inputs WHERE is_training ORDER BY 1) AS countries,
        ARRAY(SELECT DISTINCT category FROM model_inputs WHERE is_training ORDER BY 1) AS categories
    FROM model_inputs
)
SELECT transaction_id, [(v = country)::INT FOR v IN countries] AS country_vector,
    [(v = category)::INT FOR v IN categories] AS category_vector
FROM known
