SELECT DISTINCT profile_key, project_id
FROM buyer_orders
JOIN order_details USING (id)
WHERE project_id IS NOT NULL
