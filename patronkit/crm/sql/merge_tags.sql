WITH bought AS (
    SELECT profile_key, list_sort(list_distinct(list(project_slug))) AS new_tags
    FROM buyer_orders JOIN order_details USING (id)
    GROUP BY profile_key
),
placed AS (
    SELECT profile_key, unnest(all_tags) AS tag, generate_subscripts(all_tags, 1) AS place
    FROM (
        SELECT profile_key, coalesce(new_tags, []) || coalesce(tags, []) AS all_tags
        FROM crm_users LEFT JOIN bought USING (profile_key)
    )
),
merged AS (
    SELECT
        profile_key,
        list(tag ORDER BY place) AS kept,
        string_agg(coalesce(tag, ''), ',' ORDER BY place) AS joined
    FROM (SELECT profile_key, tag, min(place) AS place FROM placed GROUP BY profile_key, tag)
    GROUP BY profile_key
)
SELECT
    profile_key,
    coalesce(kept, []) AS tags,
    coalesce(',' || nullif(joined, '') || ',', '') AS tag_string
FROM crm_users
LEFT JOIN merged USING (profile_key)
