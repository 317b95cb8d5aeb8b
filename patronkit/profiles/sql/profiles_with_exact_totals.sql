WITH slugs AS (
    SELECT profile_key, string_agg(DISTINCT project_slug, ',' ORDER BY project_slug) AS joined
    FROM buyer_orders JOIN order_details USING (id)
    GROUP BY profile_key
)
SELECT
    profile_key,
    count(o.id) AS num_orders,
    count(*) FILTER (status = 'paid') AS status_num_paid,
    count(*) FILTER (status = 'drawing') AS status_num_drawing,
    coalesce(sum(payment) FILTER (payable), 0)::DECIMAL(28, 2) AS total_payment,
    count(*) FILTER (payable AND payment IS NULL) AS bad_payments,
    coalesce(',' || nullif(any_value(joined), '') || ',', '') AS project_slug_string
FROM profiles
LEFT JOIN buyer_orders o USING (profile_key)
LEFT JOIN slugs USING (profile_key)
GROUP BY profile_key
