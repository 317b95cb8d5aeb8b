SELECT
    profile_key,
    CASE WHEN profile_key LIKE '%0' THEN 'pending' ELSE 'delivered' END AS state,
    name,
    email,
    coalesce(t.num_orders, 0) AS num_orders,
    CASE WHEN t.num_orders IS NULL THEN 0 ELSE t.total_payment END AS total_payment
FROM profiles
LEFT JOIN buyer_totals t USING (profile_key)
