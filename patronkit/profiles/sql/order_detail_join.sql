SELECT DISTINCT id, project_id, project_slug FROM shop_orders LEFT JOIN order_details USING (id)
