SELECT
    project_id,
    count(*) AS tickets,
    count(*) - count(slug) AS unnamed,
    count(DISTINCT slug) AS num_slugs,
    first(slug ORDER BY uses DESC, slug) FILTER (slug IS NOT NULL) AS main_slug,
    coalesce(bool_or(contains(slug, ',')), false) AS has_comma,
    bool_or(slug IS NOT NULL AND projects > 1) AS is_shared
FROM (
    SELECT
        project_id,
        nullif(project_slug, '') AS slug,
        count(*) OVER (PARTITION BY project_id, project_slug) AS uses,
        count(DISTINCT project_id) OVER (PARTITION BY project_slug) AS projects
    FROM order_details
    WHERE project_id IS NOT NULL
)
GROUP BY project_id
