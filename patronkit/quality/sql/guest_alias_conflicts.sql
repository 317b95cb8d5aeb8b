SELECT
    guest_id,
    count(DISTINCT nullif(id, 0)) AS accounts,
    bool_or(profile_key LIKE 'gid%') AS has_guest_profile,
    arg_max(profile_key, seq) FILTER (id <> 0) AS winner_key,
    (
        SELECT count(*) FROM shop_orders o
        WHERE o.guest_id = c.guest_id AND coalesce(o.customer_id, 0) = 0
    ) AS guest_orders
FROM customer_rows c
WHERE guest_id <> 0
GROUP BY guest_id
HAVING count(DISTINCT profile_key) > 1
