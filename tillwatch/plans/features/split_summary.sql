WITH sizes AS (
    SELECT count(*) AS n, count(*) FILTER (is_fraud) AS frauds, (n + 4) // 5 AS test_rows,
        round_even(test_rows * frauds / greatest(n, 1), 0)::BIGINT AS test_frauds
    FROM card_transactions
)
SELECT 'test' AS split_name, test_rows AS row_count, test_frauds AS fraud_count FROM sizes WHERE test_rows > 0
UNION ALL
SELECT 'train', n - test_rows, frauds - test_frauds FROM sizes WHERE n > test_rows
