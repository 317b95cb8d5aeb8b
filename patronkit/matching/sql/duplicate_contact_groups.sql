SELECT
    contact_kind,
    contact_value,
    count(*) AS profiles,
    count(*) FILTER (profile_key LIKE 'uid%') AS registered,
    min(profile_key) AS first_key
FROM (
    SELECT profile_key, 'email' AS contact_kind, email_value AS contact_value FROM profiles
    UNION ALL
    SELECT profile_key, 'phone', phone_value FROM profiles
)
WHERE contact_value IS NOT NULL
GROUP BY contact_kind, contact_value
HAVING count(*) > 1
