-- Each buyer's order once for every existing category that it is in.
SELECT DISTINCT o.*, c.id AS category_id, c.slug AS category_slug
FROM buyer_orders o
JOIN order_details d ON d.id = o.id
JOIN project_categories l ON l.project_id = d.project_id
JOIN categories c ON c.id = l.category_id
