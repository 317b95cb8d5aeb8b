SELECT
    if(created_at < '2024-10-01', 'before', 'after') AS period,
    profile_key,
    list(DISTINCT project_id) AS projects
FROM buyer_orders
JOIN order_details USING (id)
WHERE project_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL
