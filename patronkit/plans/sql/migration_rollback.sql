WITH keys AS (
    SELECT profile_key, bool_or(touched) AS touched, bool_or(confirmed) AS confirmed
    FROM (
        SELECT profile_key, false AS touched, false AS confirmed FROM outbox_entries
        UNION ALL
        SELECT profile_key, true, ok IS TRUE FROM delivery_receipts WHERE ok IS NOT FALSE
    )
    GROUP BY profile_key
)
SELECT
    k.profile_key,
    CASE
        WHEN NOT touched THEN 'cancel'
        WHEN c.profile_key IS NULL THEN 'delete'
        ELSE 'restore'
    END AS action,
    confirmed, user_id, name, email, phone,
    custom_attributes.guest_id AS guest_id,
    custom_attributes.purchase_times AS purchase_times,
    tags
FROM keys k
LEFT JOIN crm_users c ON c.profile_key = CASE WHEN touched THEN k.profile_key END
