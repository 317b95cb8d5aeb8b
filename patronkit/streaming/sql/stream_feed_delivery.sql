SELECT *
FROM (
    SELECT 'uid' || user_id AS profile_key, line_id, name, email, phone
    FROM feed_lines
    WHERE user_id IS NOT NULL
    UNION ALL
    SELECT profile_key, NULL, name, email, phone FROM crm_users
)
QUALIFY row_number() OVER (PARTITION BY profile_key ORDER BY line_id DESC NULLS LAST) = 1
