WITH marked AS (
    SELECT
        *,
        created_at > lag(created_at) OVER (PARTITION BY profile_key ORDER BY created_at)
            + INTERVAL 30 MINUTE AS after_pause
    FROM buyer_orders
    WHERE created_at IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (after_pause) OVER (PARTITION BY profile_key ORDER BY created_at) AS visit
    FROM marked
)
SELECT
    profile_key,
    min(created_at) AS first_order_at,
    max(created_at) AS last_order_at,
    count(*) AS num_orders,
    count(*) FILTER (is_abandoned) AS abandoned
FROM numbered
GROUP BY profile_key, visit
