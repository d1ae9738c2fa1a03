WITH gaps AS (
    SELECT *, alert_timestamp - lag(alert_timestamp) OVER (PARTITION BY card_id ORDER BY alert_timestamp) AS gap
    FROM stored_alerts
), numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > INTERVAL 30 MINUTE)
        OVER (PARTITION BY card_id ORDER BY alert_timestamp) AS episode_no
    FROM gaps
)
SELECT card_id, episode_no, min(alert_timestamp) AS first_alert, max(alert_timestamp) AS last_alert,
    count(*) AS alert_count, sum(amount)::DECIMAL(22, 2) AS total_amount, max(fraud_score) AS max_score,
    count(DISTINCT country) AS country_count
FROM numbered
GROUP BY ALL
