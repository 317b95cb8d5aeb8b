SELECT
    profile_key,
    count(*) FILTER (created_at < '2024-10-01') AS past_orders,
    bool_or(created_at >= '2024-10-01' AND created_at < '2024-12-30') AS bought_again,
    epoch(max(created_at) FILTER (created_at < '2024-10-01')) AS last_order_second
FROM buyer_orders
GROUP BY profile_key
HAVING past_orders > 0
