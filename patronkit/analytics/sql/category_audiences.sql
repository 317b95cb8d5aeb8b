SELECT
    category_slug,
    profile_key,
    email,
    count(DISTINCT o.id) AS num_orders,
    max(o.created_at) AS last_order_at
FROM category_orders o
JOIN profiles USING (profile_key)
WHERE category_slug <> ''
GROUP BY ALL
