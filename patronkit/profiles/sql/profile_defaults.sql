SELECT
    p.profile_key, user_id, name, email, phone, NULL::TIMESTAMP AS created_at, locale, note,
    guest_id::VARCHAR AS guest_id, is_from_guest, is_oauth_wechat, is_oauth_qq,
    0::BIGINT AS num_orders,
    0::BIGINT AS total_payment,
    '' AS project_slug_string,
    '' AS category_slug_string,
    '' AS promoter_username_string,
    coalesce(COLUMNS('^status_num_.*'), 0) AS '\0'
FROM profiles p
-- Joined only for the names of its counters.
LEFT JOIN buyer_totals ON false
