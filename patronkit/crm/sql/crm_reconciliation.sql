SELECT
    profile_key,
    CASE
        WHEN NOT in_crm THEN 'missing'
        WHEN NOT in_shop THEN 'extra'
        WHEN differing <> '' THEN 'changed'
        ELSE 'same'
    END AS state,
    CASE WHEN in_crm AND in_shop THEN differing END AS changed_fields
FROM (
    SELECT
        coalesce(p.profile_key, c.profile_key) AS profile_key,
        p.profile_key IS NOT NULL AS in_shop,
        c.profile_key IS NOT NULL AS in_crm,
        concat_ws(
            ',',
            CASE WHEN p.name IS DISTINCT FROM c.name THEN 'name' END,
            CASE WHEN p.email IS DISTINCT FROM c.email THEN 'email' END,
            CASE WHEN p.phone IS DISTINCT FROM c.phone THEN 'phone' END
        ) AS differing
    FROM profiles p
    FULL JOIN crm_users c ON c.profile_key = p.profile_key
)
