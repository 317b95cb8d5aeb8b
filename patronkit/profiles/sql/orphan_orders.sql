SELECT
    id AS order_id, customer_id, guest_id, profile_key,
    CASE left(profile_key, 3)
        WHEN 'uid' THEN 'unknown_customer' WHEN 'gid' THEN 'unknown_guest' ELSE 'no_ids'
    END AS reason
FROM keyed_orders ANTI JOIN profiles USING (profile_key)
