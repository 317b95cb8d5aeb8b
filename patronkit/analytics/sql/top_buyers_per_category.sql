SELECT
    category_id,
    (row_number() OVER (PARTITION BY category_id ORDER BY sum(payment) DESC, profile_key))::INTEGER
        AS place,
    profile_key,
    sum(payment)::DECIMAL(28, 2) AS spend,
    count(*) AS num_orders
FROM category_orders
WHERE payable AND payment IS NOT NULL
GROUP BY category_id, profile_key
QUALIFY place <= 10
