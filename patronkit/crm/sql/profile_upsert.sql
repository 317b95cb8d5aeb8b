SELECT
    profile_key,
    CASE WHEN profile_key IN (SELECT profile_key FROM crm_users) THEN 'replaced' ELSE 'inserted' END
        AS action,
    user_id, name, email, phone, guest_id::VARCHAR AS guest_id,
    (SELECT count(*) FROM buyer_orders o WHERE o.profile_key = p.profile_key) AS purchase_times
FROM profiles p
UNION ALL
SELECT
    profile_key, 'kept', user_id, name, email, phone,
    custom_attributes.guest_id, custom_attributes.purchase_times
FROM crm_users ANTI JOIN profiles USING (profile_key)
