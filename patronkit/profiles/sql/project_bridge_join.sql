SELECT DISTINCT o.id, d.project_id, category_id, c.slug AS category_slug
FROM shop_orders o
LEFT JOIN order_details d ON d.id = o.id
LEFT JOIN project_categories l ON l.project_id = d.project_id
LEFT JOIN categories c ON c.id = category_id
