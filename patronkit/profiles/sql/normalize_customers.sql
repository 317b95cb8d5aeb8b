SELECT
    profile_key, user_id, name, email, phone, NULL::TIMESTAMP AS created_at, locale, note,
    guest_id::VARCHAR AS guest_id, is_from_guest, is_oauth_wechat, is_oauth_qq
FROM profiles
