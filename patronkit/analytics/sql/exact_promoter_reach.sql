SELECT
    promoter_id,
    date_trunc('month', created_at)::DATE AS order_month,
    count(*) AS num_orders,
    count(DISTINCT profile_key) AS buyers
FROM buyer_orders
WHERE promoter_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY CUBE (promoter_id, order_month)
