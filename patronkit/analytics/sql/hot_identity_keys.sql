SELECT id_kind, id_value, count(*) AS approx_orders
FROM (
    SELECT 'customer' AS id_kind, customer_id AS id_value FROM shop_orders
    UNION ALL
    SELECT 'guest', guest_id FROM shop_orders
)
WHERE id_value <> 0
GROUP BY id_kind, id_value
HAVING 100 * count(*) >= (SELECT count(*) FROM shop_orders)
