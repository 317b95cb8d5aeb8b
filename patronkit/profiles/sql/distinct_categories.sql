SELECT
    customer_id,
    guest_id,
    list(DISTINCT category_slug ORDER BY category_slug NULLS LAST) AS categories
FROM order_slugs
GROUP BY ALL
