SELECT
    seq, id, guest_id, first_name, last_name, email, mobile, tpps, created_at, locale, note,
    profile_key
FROM profiles
