-- Every order with its buyer's key, which may be null, and what its status means.
SELECT
    o.*,
    CASE
        WHEN customer_id <> 0 THEN 'uid' || customer_id
        WHEN o.guest_id <> 0 THEN coalesce(owner_key, 'gid' || o.guest_id)
    END AS profile_key,
    coalesce(status = 'pending' AND deleted_at IS NOT NULL, false) AS is_abandoned,
    CASE WHEN is_abandoned THEN 'pending_deleted' ELSE status END AS bucket,
    coalesce(status IN
        ('paid', 'waiting_for_delivery', 'delivered', 'waiting_for_pickup', 'completed'), false
    ) AS payable,
    trunc(payment)::BIGINT AS whole_payment
FROM shop_orders o
LEFT JOIN aliases a ON a.guest_id = o.guest_id
