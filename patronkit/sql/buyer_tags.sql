-- Each buyer's slugs, as sorted sets and as comma-wrapped strings.
SELECT
    *,
    array_to_string([coalesce(tag, '') FOR tag IN projects], ',') AS joined_projects,
    array_to_string([coalesce(tag, '') FOR tag IN categories], ',') AS joined_categories,
    coalesce(',' || nullif(joined_projects, '') || ',', '') AS project_slug_string,
    coalesce(',' || nullif(joined_categories, '') || ',', '') AS category_slug_string
FROM (
    SELECT
        profile_key,
        list(DISTINCT project_slug ORDER BY project_slug NULLS LAST) AS projects,
        list(DISTINCT category_slug ORDER BY category_slug NULLS LAST) AS categories
    FROM order_slugs
    WHERE profile_key IS NOT NULL
    GROUP BY profile_key
)
