-- The orders after the change log.
SELECT
    id, customer_id, guest_id, status, deleted_at, promoter_id, payment, created_at,
    change_id AS last_change_id
FROM (
    SELECT * FROM shop_orders
    UNION ALL BY NAME
    SELECT * FROM order_changes
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC NULLS LAST) = 1
    AND op IS DISTINCT FROM 'delete'
