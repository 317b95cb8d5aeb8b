SELECT
    customer_id,
    guest_id,
    list(DISTINCT project_slug ORDER BY project_slug NULLS LAST) AS projects
FROM order_slugs
GROUP BY ALL
