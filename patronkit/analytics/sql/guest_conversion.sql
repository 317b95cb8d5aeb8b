SELECT
    date_trunc('month', first_day)::DATE AS first_month,
    count(*) AS guests,
    count(account_day) AS converted,
    median(account_day - first_day)::DOUBLE AS median_days
FROM (
    SELECT
        min(created_at)::DATE AS first_day,
        (min(created_at) FILTER (customer_id <> 0))::DATE AS account_day
    FROM buyer_orders
    WHERE created_at IS NOT NULL
    GROUP BY profile_key
    HAVING first(coalesce(customer_id, 0) ORDER BY created_at, id) = 0
)
GROUP BY first_month
