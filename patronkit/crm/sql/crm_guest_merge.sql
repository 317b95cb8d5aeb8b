SELECT
    coalesce(owner_key, c.profile_key) AS profile_key,
    count(owner_key) AS merged_guests,
    sum(c.custom_attributes.purchase_times)::BIGINT AS purchase_times,
    first(c.email ORDER BY owner_key IS NOT NULL, c.profile_key) FILTER (c.email <> '') AS email
FROM crm_users c
LEFT JOIN aliases a ON c.profile_key = 'gid' || a.guest_id
GROUP BY 1
