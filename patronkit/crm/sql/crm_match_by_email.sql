SELECT
    line_id,
    CASE
        WHEN address IS NULL THEN 'no_email'
        WHEN count(c.profile_key) = 0 THEN 'unknown'
        WHEN count(c.profile_key) = 1 THEN 'matched'
        ELSE 'ambiguous'
    END AS outcome,
    count(c.profile_key) AS candidates,
    CASE WHEN count(c.profile_key) = 1 THEN min(c.profile_key) END AS profile_key
FROM (
    SELECT line_id, nullif(lower(trim(email, ' ')), '') AS address
    FROM feed_lines
    WHERE doc IS NOT NULL AND user_id IS NULL
)
LEFT JOIN crm_users c ON lower(trim(c.email, ' ')) = address
GROUP BY line_id, address
