SELECT
    profile_key,
    'status_num_' || coalesce(bucket, 'null') AS attribute,
    count(*) AS num_orders,
    coalesce(bucket IN (
        'pending', 'pending_deleted', 'paid', 'waiting_for_delivery', 'waiting_for_delivery_unpaid',
        'delivered', 'waiting_for_pickup', 'waiting_for_pickup_unpaid', 'completed', 'closed',
        'refund_pending', 'refunded', 'refund_failed'
    ), false) AS listed
FROM buyer_orders
WHERE promoter_id IN (SELECT id FROM promoters)
GROUP BY ALL
