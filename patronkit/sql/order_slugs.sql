-- Every order with each project slug and category slug that left joins lead to.
SELECT o.*, d.project_slug, c.slug AS category_slug
FROM keyed_orders o
LEFT JOIN order_details d ON d.id = o.id
LEFT JOIN project_categories l ON l.project_id = d.project_id
LEFT JOIN categories c ON c.id = l.category_id
