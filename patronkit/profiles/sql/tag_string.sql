SELECT profile_key, project_slug_string, category_slug_string FROM buyer_tags
