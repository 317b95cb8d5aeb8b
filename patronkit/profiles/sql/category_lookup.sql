SELECT DISTINCT category_id, project_id, slug AS category_slug
FROM project_categories
LEFT JOIN categories ON id = category_id
