SELECT
    a.id AS order_id,
    a.profile_key,
    a.deleted_at,
    n.id AS next_order_id,
    n.created_at AS next_order_at,
    n.payment AS next_payment
FROM (SELECT * FROM buyer_orders WHERE is_abandoned) a
LEFT JOIN buyer_orders n
    ON n.profile_key = a.profile_key
    AND n.payable
    AND n.created_at > a.deleted_at
    AND n.created_at <= a.deleted_at + INTERVAL 168 HOUR
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY n.created_at, n.id) = 1
