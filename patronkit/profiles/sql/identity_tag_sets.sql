SELECT profile_key, projects, categories FROM buyer_tags
