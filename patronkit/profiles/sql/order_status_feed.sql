SELECT
    o.id, customer_id, guest_id, status, deleted_at, username AS promoter_username_string, payment
FROM shop_orders o
JOIN promoters p ON p.id = o.promoter_id
