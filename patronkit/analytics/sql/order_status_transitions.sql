WITH states AS (
    SELECT
        id,
        change_id,
        changed_at,
        CASE
            WHEN op = 'delete' THEN '(absent)'
            WHEN status = 'pending' AND deleted_at IS NOT NULL THEN 'pending_deleted'
            ELSE coalesce(status, '(null)')
        END AS to_state
    FROM (SELECT DISTINCT * FROM order_changes UNION ALL BY NAME SELECT * FROM shop_orders)
)
SELECT
    from_state,
    to_state,
    count(*) AS transitions,
    count(DISTINCT id) AS num_orders,
    avg(micros) / 1e6 AS mean_seconds
FROM (
    SELECT
        *,
        lag(to_state, 1, '(absent)') OVER in_order AS from_state,
        epoch_us(changed_at) - epoch_us(lag(changed_at) OVER in_order) AS micros
    FROM states
    WINDOW in_order AS (PARTITION BY id ORDER BY change_id NULLS FIRST)
)
WHERE change_id IS NOT NULL AND from_state <> to_state
GROUP BY from_state, to_state
