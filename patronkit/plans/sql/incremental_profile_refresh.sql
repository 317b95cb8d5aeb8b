WITH both_states AS (
    SELECT
        o.*,
        CASE
            WHEN customer_id <> 0 THEN 'uid' || customer_id
            WHEN o.guest_id <> 0 THEN coalesce(owner_key, 'gid' || o.guest_id)
        END AS profile_key,
        p.id IS NOT NULL AS promoted,
        promoted AND status IN
            ('paid', 'waiting_for_delivery', 'delivered', 'waiting_for_pickup', 'completed') AS paid
    FROM (
        SELECT *, false AS refreshed FROM shop_orders
        UNION ALL BY NAME
        SELECT *, true AS refreshed FROM updated_orders
    ) o
    LEFT JOIN aliases a ON a.guest_id = o.guest_id
    LEFT JOIN promoters p ON p.id = o.promoter_id
),
measured AS (
    SELECT
        profile_key,
        refreshed,
        count(id) AS num_orders,
        count(*) FILTER (promoted AND status = 'refunded') AS status_num_refunded,
        CASE WHEN count(*) FILTER (paid AND payment IS NULL) = 0 THEN
            coalesce(sum(trunc(payment)) FILTER (paid), 0)::BIGINT
        END AS total_payment
    FROM (SELECT profile_key, unnest([false, true]) AS refreshed FROM profiles)
    LEFT JOIN both_states USING (profile_key, refreshed)
    GROUP BY profile_key, refreshed
)
SELECT
    profile_key,
    n.num_orders,
    n.status_num_refunded,
    n.total_payment,
    n.num_orders <> o.num_orders
        OR n.status_num_refunded <> o.status_num_refunded
        OR n.total_payment IS DISTINCT FROM o.total_payment AS changed
FROM measured n
JOIN measured o USING (profile_key)
WHERE n.refreshed AND NOT o.refreshed
