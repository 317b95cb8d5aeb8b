SELECT
    id AS order_id,
    profile_key,
    CASE
        WHEN customer_id <> 0 THEN 'customer'
        WHEN profile_key LIKE 'uid%' THEN 'alias'
        WHEN profile_key LIKE 'gid%' THEN 'guest'
        ELSE 'none'
    END AS route
FROM keyed_orders
