SELECT profile_key, seq, name, email, phone, is_from_guest FROM profiles
