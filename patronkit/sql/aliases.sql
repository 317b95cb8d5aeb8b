-- The account that claimed each guest id last.
SELECT guest_id, 'uid' || arg_max(id, seq) AS owner_key
FROM shop_customers
WHERE id <> 0 AND guest_id <> 0
GROUP BY guest_id
