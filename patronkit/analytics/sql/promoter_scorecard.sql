SELECT
    lower(username) AS promoter_name,
    date_trunc('month', created_at)::DATE AS order_month,
    count(*) AS num_orders,
    count(DISTINCT profile_key) AS buyers,
    count(*) FILTER (order_no = 1) AS new_buyers,
    coalesce(sum(payment) FILTER (payable), 0)::DECIMAL(28, 2) AS revenue,
    count(*) FILTER (status IN ('refund_pending', 'refunded', 'refund_failed')) / count(*)
        AS refund_share
FROM (
    SELECT *, row_number() OVER (PARTITION BY profile_key ORDER BY created_at, id) AS order_no
    FROM buyer_orders
    WHERE created_at IS NOT NULL
) o
JOIN promoters p ON p.id = o.promoter_id
WHERE username IS NOT NULL
GROUP BY promoter_name, order_month
