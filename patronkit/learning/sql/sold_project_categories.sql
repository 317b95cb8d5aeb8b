SELECT project_id, list_distinct(list(c.id)) AS category_ids
FROM buyer_orders
JOIN order_details USING (id)
LEFT JOIN project_categories USING (project_id)
LEFT JOIN categories c ON c.id = category_id
WHERE project_id IS NOT NULL
GROUP BY project_id
