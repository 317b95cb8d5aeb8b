WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (
        SELECT profile_key, date_trunc('month', min(created_at))::DATE AS cohort_month
        FROM buyer_orders
        GROUP BY profile_key
    )
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, created_at::DATE)::INTEGER AS months_since,
    count(DISTINCT profile_key) AS active_buyers,
    cohort_size,
    count(DISTINCT profile_key) / cohort_size AS retention
FROM buyer_orders
JOIN cohorts USING (profile_key)
WHERE created_at IS NOT NULL
GROUP BY cohort_month, months_since, cohort_size
