SELECT id AS order_id, NOT payable AS is_refund, coalesce(payment, 0)::DOUBLE AS payment
FROM keyed_orders
WHERE created_at >= '2024-10-01'
    AND (payable OR status IN ('refund_pending', 'refunded', 'refund_failed'))
