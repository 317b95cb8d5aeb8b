SELECT
    customer_id,
    guest_id,
    count(DISTINCT id) AS num_orders,
    list(DISTINCT project_slug ORDER BY project_slug NULLS LAST) AS project_slug_string,
    list(DISTINCT category_slug ORDER BY category_slug NULLS LAST) AS category_slug_string
FROM order_slugs
GROUP BY ALL
