SELECT profile_key, user_id, name, email, phone, NULL::TIMESTAMP AS created_at, locale, note
FROM profiles
