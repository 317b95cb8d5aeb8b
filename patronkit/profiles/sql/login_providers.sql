SELECT
    provider,
    count(*) AS mentioned,
    count(*) FILTER (login::VARCHAR NOT IN ('null', 'false', '""', '0', '0.0', '-0.0')) AS linked
FROM (
    SELECT unnest(json_keys(logins)) AS provider, unnest(json_extract(logins, '$.*')) AS login
    FROM profiles
)
GROUP BY provider
