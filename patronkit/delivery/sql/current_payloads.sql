SELECT profile_key, payload FROM current_entries
