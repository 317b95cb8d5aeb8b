SELECT
    CASE
        WHEN status = 'pending' AND deleted_at IS NOT NULL THEN 'pending_deleted'
        ELSE coalesce(status, '(null)')
    END AS bucket,
    count(*) AS num_orders,
    coalesce(sum(payment), 0)::DECIMAL(28, 2) AS amount
FROM updated_orders
GROUP BY bucket
