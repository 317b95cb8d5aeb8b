SELECT
    profile_key,
    count(*) AS num_orders,
    coalesce(sum(payment) FILTER (payable), 0) AS spend,
    DATE '2025-01-01' - max(created_at)::DATE AS idle_days
FROM buyer_orders
WHERE created_at IS NOT NULL
GROUP BY profile_key
