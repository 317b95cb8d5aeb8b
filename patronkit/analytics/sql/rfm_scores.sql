SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY last_order_at) - 1) // count(*) OVER ())::INTEGER
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY num_orders) - 1) // count(*) OVER ())::INTEGER
        AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM (
    SELECT
        profile_key,
        max(created_at) AS last_order_at,
        count(*) AS num_orders,
        sum(payment)::DECIMAL(28, 2) AS spend
    FROM buyer_orders
    WHERE payable AND payment IS NOT NULL AND created_at IS NOT NULL
    GROUP BY profile_key
)
