WITH amounts AS (
    SELECT *, (amount * 100)::BIGINT AS cents, cume_dist() OVER (PARTITION BY category ORDER BY amount) AS share
    FROM card_transactions
), fences AS (
    SELECT category, 2.5 * quantile_cont(cents, 0.75) - 1.5 * quantile_cont(cents, 0.25) AS fence
    FROM amounts GROUP BY ALL
)
SELECT transaction_id, card_id, category, amount, is_fraud, fence / 100 AS upper_fence, share AS share_at_or_below
FROM amounts JOIN fences USING (category)
WHERE cents > fence
