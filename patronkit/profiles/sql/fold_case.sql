SELECT
    lower(username) AS promoter_name,
    count(DISTINCT username) AS spellings,
    count(*) AS num_orders
FROM shop_orders o
JOIN promoters p ON p.id = o.promoter_id
WHERE username IS NOT NULL
GROUP BY ALL
