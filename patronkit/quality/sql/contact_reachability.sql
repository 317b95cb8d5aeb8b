SELECT
    kind,
    locale,
    count(*) AS profiles,
    count(*) FILTER (has_email AND NOT has_phone) AS email_only,
    count(*) FILTER (has_phone AND NOT has_email) AS phone_only,
    count(*) FILTER (has_email AND has_phone) AS email_and_phone,
    count(*) FILTER (NOT has_email AND NOT has_phone) AS unreachable
FROM (
    SELECT
        CASE WHEN profile_key LIKE 'uid%' THEN 'registered' ELSE 'guest' END AS kind,
        coalesce(nullif(locale, ''), 'unknown') AS locale,
        coalesce(email <> '', false) AS has_email,
        phone IS NOT NULL AS has_phone
    FROM profiles
)
GROUP BY CUBE (kind, locale)
