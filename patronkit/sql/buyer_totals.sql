-- Each buyer's order count, and the total, promoters and counters of the promoted orders.
SELECT
    profile_key,
    count(*) AS num_orders,
    count(p.id) FILTER (payable AND payment IS NULL) AS bad_payments,
    CASE WHEN bad_payments = 0 THEN
        coalesce(sum(whole_payment) FILTER (payable AND p.id IS NOT NULL), 0)::BIGINT
    END AS total_payment,
    list_sort(list_distinct(list(lower(p.username)))) AS promoter_names,
    count(p.id) FILTER (bucket = 'pending') AS status_num_pending,
    count(p.id) FILTER (bucket = 'pending_deleted') AS status_num_pending_deleted,
    count(p.id) FILTER (bucket = 'paid') AS status_num_paid,
    count(p.id) FILTER (bucket = 'waiting_for_delivery') AS status_num_waiting_for_delivery,
    count(p.id) FILTER (bucket = 'waiting_for_delivery_unpaid')
        AS status_num_waiting_for_delivery_unpaid,
    count(p.id) FILTER (bucket = 'delivered') AS status_num_delivered,
    count(p.id) FILTER (bucket = 'waiting_for_pickup') AS status_num_waiting_for_pickup,
    count(p.id) FILTER (bucket = 'waiting_for_pickup_unpaid')
        AS status_num_waiting_for_pickup_unpaid,
    count(p.id) FILTER (bucket = 'completed') AS status_num_completed,
    count(p.id) FILTER (bucket = 'closed') AS status_num_closed,
    count(p.id) FILTER (bucket = 'refund_pending') AS status_num_refund_pending,
    count(p.id) FILTER (bucket = 'refunded') AS status_num_refunded,
    count(p.id) FILTER (bucket = 'refund_failed') AS status_num_refund_failed
FROM buyer_orders o
LEFT JOIN promoters p ON p.id = o.promoter_id
GROUP BY profile_key
