SELECT
    profile_key, user_id, name, email, phone, NULL::TIMESTAMP AS created_at, locale, note,
    guest_id::VARCHAR AS guest_id, is_from_guest, is_oauth_wechat, is_oauth_qq,
    coalesce(t.num_orders, 0) AS num_orders,
    CASE WHEN t.num_orders IS NULL THEN 0 ELSE t.total_payment END AS total_payment,
    coalesce(project_slug_string, '') AS project_slug_string,
    coalesce(category_slug_string, '') AS category_slug_string,
    coalesce(',' || nullif(array_to_string(promoter_names, ','), '') || ',', '')
        AS promoter_username_string,
    coalesce(COLUMNS('^status_num_.*'), 0) AS '\0'
FROM profiles
LEFT JOIN buyer_totals t USING (profile_key)
LEFT JOIN buyer_tags USING (profile_key)
