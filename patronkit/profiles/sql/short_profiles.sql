SELECT
    profile_key,
    {
        'user_id': user_id,
        'name': name,
        'email': email,
        'phone': phone,
        'custom_attributes': {'guest_id': guest_id::VARCHAR}
    } AS profile
FROM profiles
