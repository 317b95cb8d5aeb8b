SELECT profile_key, attribute, length(tags)::INTEGER AS characters
FROM (
    SELECT
        profile_key,
        project_slug_string,
        category_slug_string,
        ',' || array_to_string(promoter_names, ',') || ',' AS promoter_username_string
    FROM profiles
    JOIN buyer_tags USING (profile_key)
    JOIN buyer_totals USING (profile_key)
) UNPIVOT (tags FOR attribute IN (COLUMNS('_string$')))
WHERE length(tags) > 255
