SELECT
    profile_key,
    count(*) AS num_orders,
    count(*) FILTER (coalesce(customer_id, 0) = 0) AS guest_orders,
    max(created_at) AS last_order_at
FROM buyer_orders
GROUP BY profile_key
