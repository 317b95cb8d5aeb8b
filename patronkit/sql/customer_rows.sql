-- Every customer row with its key and the fields derived from it.
SELECT
    *,
    CASE WHEN id <> 0 THEN 'uid' || id WHEN guest_id <> 0 THEN 'gid' || guest_id END AS profile_key,
    id::VARCHAR AS user_id,
    concat_ws(' ', nullif(first_name, ''), nullif(last_name, '')) AS name,
    nullif(mobile, '') AS phone,
    coalesce(guest_id > 0, false) AS is_from_guest,
    CASE WHEN json_valid(tpps) THEN CASE WHEN json_type(tpps) = 'OBJECT' THEN tpps END END
        AS logins,
    coalesce(json_extract(logins, '$.wechat')::VARCHAR
        NOT IN ('null', 'false', '""', '0', '0.0', '-0.0'), false) AS is_oauth_wechat,
    coalesce(json_extract(logins, '$.qq')::VARCHAR
        NOT IN ('null', 'false', '""', '0', '0.0', '-0.0'), false) AS is_oauth_qq,
    CASE WHEN contains(email, '@') THEN lower(trim(email, ' ')) END AS email_value,
    nullif(regexp_replace(mobile, '[^0-9]', '', 'g'), '') AS phone_value
FROM shop_customers
