SELECT guest_id, owner_key AS profile_key FROM aliases
