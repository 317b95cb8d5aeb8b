SELECT
    o.id AS order_id,
    c.seq AS customer_seq,
    CASE
        WHEN c.seq IS NULL THEN 'none'
        WHEN nullif(o.customer_id, 0) = c.id AND nullif(o.guest_id, 0) = c.guest_id THEN 'both'
        WHEN nullif(o.customer_id, 0) = c.id THEN 'customer'
        ELSE 'guest'
    END AS matched_on
FROM shop_orders o
LEFT JOIN shop_customers c ON nullif(o.customer_id, 0) = c.id OR nullif(o.guest_id, 0) = c.guest_id
