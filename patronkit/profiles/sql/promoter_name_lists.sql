WITH promoted AS (
    SELECT profile_key, coalesce(usernames, list_distinct([lower(username)])) AS names
    FROM buyer_orders o JOIN promoters p ON p.id = o.promoter_id
),
gathered AS (
    SELECT
        profile_key,
        count(*) AS num_names,
        string_agg(coalesce(name, ''), ',' ORDER BY name NULLS LAST) AS joined
    FROM (SELECT DISTINCT profile_key, unnest(names) AS name FROM promoted)
    GROUP BY profile_key
)
SELECT
    profile_key,
    coalesce(num_names, 0) AS num_names,
    coalesce(',' || nullif(joined, '') || ',', '') AS promoter_username_string
FROM (SELECT DISTINCT profile_key FROM promoted)
LEFT JOIN gathered USING (profile_key)
